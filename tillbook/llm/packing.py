"""Pack documents into training sequences with little padding.

A document is split only if it exceeds the sequence length. The histogram of chunk lengths defines
a small cutting-stock problem, whose patterns determine which lengths share a sequence. Chunks of
each length are then ranked, and each rank maps to a slot in those patterns, so every task needs
only its own rows.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from tillbook.llm.arrays import to_binary_array, concat_ranges
from tillbook.llm.cutting_stock import Plan, plan_bins
from tillbook.llm.tokenizing import map_token_ids
from tillbook.operators.ordering import over_ordered_groups, rank
from tillbook.workspace import stage

# Lengths are rounded up to one of this many widths to bound the size of the linear program. This
# wastes half a step per chunk on average: under 4 tokens at a sequence length of 4,096.
WIDTHS = 512
_PIECES_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)


def tokenize_and_split_documents(
    docs: DataFrame, tokenizer_path: str, eos_id: int, max_length: int
) -> DataFrame:
    """Tokenize each document, append ``eos_id`` and split into chunks of up to ``max_length``.

    Each chunk has a ``doc_id``, a ``start`` offset within the document's ``doc_tokens`` tokens, a
    ``length``, and ``ids`` encoded as little-endian uint32. Null or empty text yields only the EOS
    token. Each row is treated as a separate document, even if its id is null or duplicated, as in
    an upsampled mix. Other columns are ignored.
    """

    def split_batch(
        doc_ids: pa.Array, token_ids: np.ndarray, counts: np.ndarray
    ) -> pa.RecordBatch:
        num_chunks = -(-counts // max_length)
        doc_idx = np.repeat(np.arange(len(counts)), num_chunks)
        starts = concat_ranges(np.zeros_like(num_chunks), num_chunks) * max_length
        lengths = np.minimum(counts[doc_idx] - starts, max_length)
        columns = [
            doc_ids.take(doc_idx),
            starts,
            lengths,
            counts[doc_idx],
            to_binary_array(token_ids, lengths),
        ]
        return pa.record_batch(
            columns, ["doc_id", "start", "length", "doc_tokens", "ids"]
        )

    return map_token_ids(docs, tokenizer_path, eos_id, split_batch, _PIECES_SCHEMA)


def assign_to_sequences(
    chunks: DataFrame, max_length: int, num_widths: int = WIDTHS
) -> DataFrame:
    """Assign each chunk a zero-based ``sequence_id`` and ``offset``, packing chunks contiguously.

    Chunks must have ``doc_id``, ``start`` and a ``length`` from 1 to ``max_length``; other columns
    are preserved. Chunks of the same width are assigned slots in ``doc_id``, ``start`` order.
    Empty input returns no rows.
    """
    num_widths = min(num_widths, max_length)
    chunks = chunks.drop("sequence_id", "offset")
    staged = stage(chunks.withColumn("_serial", monotonically_increasing_id()))
    width = expr(f"(length * {num_widths} + {max_length - 1}) DIV {max_length}").alias(
        "width"
    )
    bucketed = staged.select("_serial", "doc_id", "start", "length", width)
    demand = np.zeros(num_widths + 1, np.int64)
    for chunk_width, count in bucketed.groupBy("width").count().collect():
        demand[chunk_width] = count
    # Small enough to broadcast: about num_widths patterns, each with at most num_widths rows.
    slots = broadcast(_slots(chunks.sparkSession, plan_bins(demand)))
    ranked = over_ordered_groups(
        bucketed, ["width"], ["doc_id", "start", "_serial"], rank=rank()
    )
    # Round-robin sends adjacent ranks, such as copies of one document, to different sequences.
    assigned = (
        ranked.join(slots, "width")
        .filter(
            "rank > ranks_before AND rank <= ranks_before + sequences * per_sequence"
        )
        .withColumn(
            "sequence_id",
            expr("first_sequence + (rank - ranks_before - 1) % sequences"),
        )
    )
    sequence_window = Window.partitionBy("sequence_id").orderBy(desc("width"), "rank")
    offset = (F.sum("length").over(sequence_window) - col("length")).alias("offset")
    return staged.join(
        assigned.select("_serial", "sequence_id", offset), "_serial"
    ).drop("_serial")


def _slots(spark: SparkSession, plan: Plan) -> DataFrame:
    """Build a lookup table from rank ranges to sequences, with one row per pattern and width."""
    rows, ranks_used, first_sequence = [], {}, 0
    for pattern, num_sequences in plan:
        for width in np.flatnonzero(pattern):
            rank_offset = ranks_used.get(width, 0)
            rows.append(
                (width, rank_offset, pattern[width], num_sequences, first_sequence)
            )
            ranks_used[width] = rank_offset + pattern[width] * num_sequences
        first_sequence += num_sequences
    names = ["width", "ranks_before", "per_sequence", "sequences", "first_sequence"]
    columns = np.array(rows, np.int64).reshape(-1, len(names)).T
    return spark.createDataFrame(pa.table(list(columns), names))


def pack_documents(
    docs: DataFrame, tokenizer_path: str, eos_id: int, max_length: int
) -> DataFrame:
    """Run :func:`tokenize_and_split_documents` and :func:`assign_to_sequences`, keeping ``ids``."""
    return assign_to_sequences(
        tokenize_and_split_documents(docs, tokenizer_path, eos_id, max_length),
        max_length,
    )


def assemble_sequences(assigned_chunks: DataFrame, max_length: int) -> DataFrame:
    """Concatenate chunks into sequences with ``doc_ids``, ``ids``, ``length`` and ``padding``.

    ``padding`` is the number of pad tokens still needed. A sequence whose length is a power of two
    is batched with others of the same length and needs none.
    """
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    sequences = assigned_chunks.groupBy("sequence_id").agg(
        parts, F.sum("length").alias("length")
    )
    return sequences.select(
        "sequence_id",
        col("parts.doc_id").alias("doc_ids"),
        aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        "length",
        expr(f"if(bit_count(length) = 1, 0, {max_length} - length)").alias("padding"),
    )
