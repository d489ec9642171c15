"""Store token ids in grammar-compressed shards that support random access.

A dataset directory contains two Parquet tables. ``shards`` has one row per shard of consecutive
whole documents, in ascending ``doc_id`` order. Each row stores the document ids, their token counts
and the four arrays of the shard's Re-Pair grammar as little-endian unsigned integers. ``terminals``
and ``rule_lengths`` use four bytes per entry, while ``rules`` and ``sequence`` use the dtype from
:func:`~tillbook.llm.grammar.select_symbol_dtype`. ``manifest`` records each shard's global token
range. It is written last, so its presence marks the dataset as complete.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id, xxhash64

from tillbook.llm.arrays import to_binary_array, lengths_to_offsets
from tillbook.llm.grammar import Grammar, compress, select_symbol_dtype
from tillbook.llm.tokenizing import MemoryLimits, map_token_ids
from tillbook.operators.ordering import over_ordered_groups, running_sum

SHARD_TOKENS = 2**20
# A shard never spans two batches of text, so batches should hold several shards.
_ENCODER_MEMORY_LIMITS = MemoryLimits(
    batch_bytes=20 * 2**20, remembered_bytes=24 * 2**20
)
_SHARD_SCHEMA = (
    "tokens bigint, doc_ids array<bigint>, doc_tokens array<bigint>, "
    "terminals binary, rules binary, rule_lengths binary, sequence binary"
)
# Each row is about 1 MB of compressed ids, so Parquet should not recompress or buffer many rows.
_WRITER_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.page.size.row.check.min": "1",
}


def write_token_shards(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    eos_id: int,
    shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Tokenize documents, append ``eos_id`` to each, and write them to a new directory at ``path``.

    A shard holds about ``shard_tokens`` ids, or more if it ends with a long document. Null or empty
    text is encoded as just ``eos_id``. Rows with duplicate ids are all written, ordered by text
    hash, and null ids sort first. Other columns are ignored, and empty input produces no shards.
    """
    sort_keys = ["doc_id", xxhash64("text")]
    sorted_df = (
        docs.select("doc_id", "text")
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    shards_df = map_token_ids(
        sorted_df,
        tokenizer_path,
        eos_id,
        _build_shard_row,
        _SHARD_SCHEMA,
        shard_tokens,
        _ENCODER_MEMORY_LIMITS,
    )
    indexed_df = shards_df.withColumn("shard", monotonically_increasing_id())
    indexed_df.write.options(**_WRITER_OPTIONS).parquet(f"{path}/shards")
    sizes_df = _read_shards(docs.sparkSession, path).select("shard", "tokens")
    offsets_df = over_ordered_groups(
        sizes_df, [], ["shard"], stop=running_sum("tokens")
    )
    manifest_df = offsets_df.selectExpr("shard", "stop - tokens AS start", "stop")
    manifest_df.hint("rebalance").write.parquet(f"{path}/manifest")


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, global token offset ``start``, ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers and includes the EOS token.
    """

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _iter_rows(batches):
            counts = np.array(shard["doc_tokens"], np.int64)
            yield pa.record_batch(
                {
                    "doc_id": pa.array(shard["doc_ids"], pa.int64()),
                    "start": shard["start"] + lengths_to_offsets(counts)[:-1],
                    "n_tokens": counts,
                    "ids": to_binary_array(
                        _decode_grammar(shard).decode(0, shard["tokens"]), counts
                    ),
                }
            )

    shards_df = _read_shards(spark, path).join(
        spark.read.parquet(f"{path}/manifest"), "shard"
    )
    return shards_df.mapInArrow(
        decode, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def read_token_range(
    spark: SparkSession, path: str, start: int, stop: int
) -> DataFrame:
    """Read tokens in ``[start, stop)`` as one row of ``start`` and ``ids`` per overlapping shard.

    Files for other shards are skipped, and only grammar rules that overlap the range are expanded.
    """

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _iter_rows(batches):
            read_start = max(start, shard["start"])
            ids = _decode_grammar(shard).decode(
                read_start - shard["start"], stop - shard["start"]
            )
            yield pa.record_batch({"start": [read_start], "ids": [ids.tobytes()]})

    manifest_df = spark.read.parquet(f"{path}/manifest")
    overlapping_df = manifest_df.filter((col("start") < stop) & (col("stop") > start))
    min_shard, max_shard = map(
        lit, overlapping_df.agg(F.min("shard"), F.max("shard")).first()
    )
    shards_df = _read_shards(spark, path).filter(
        col("shard").between(min_shard, max_shard)
    )
    return shards_df.join(overlapping_df, "shard").mapInArrow(
        decode, "start bigint, ids binary"
    )


def _read_shards(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(f"{_SHARD_SCHEMA}, shard bigint").parquet(f"{path}/shards")


def _build_shard_row(
    doc_ids: pa.Array, ids: np.ndarray, counts: np.ndarray
) -> pa.RecordBatch:
    offsets = [0, len(counts)]
    metadata_cols = {
        "tokens": [len(ids)],
        "doc_ids": pa.ListArray.from_arrays(offsets, doc_ids),
        "doc_tokens": pa.ListArray.from_arrays(offsets, counts),
    }
    grammar_cols = {
        name: [array.tobytes()] for name, array in vars(compress(ids)).items()
    }
    return pa.record_batch(metadata_cols | grammar_cols)


def _decode_grammar(shard: dict) -> Grammar:
    terminals = np.frombuffer(shard["terminals"], "<u4")
    rule_lengths = np.frombuffer(shard["rule_lengths"], "<u4")
    symbol_dtype = select_symbol_dtype(len(terminals), len(rule_lengths))
    return Grammar(
        terminals,
        np.frombuffer(shard["rules"], symbol_dtype).reshape(-1, 2),
        rule_lengths,
        np.frombuffer(shard["sequence"], symbol_dtype),
    )


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for row_index in range(batch.num_rows):
            yield batch.slice(row_index, 1).to_pylist()[0]
