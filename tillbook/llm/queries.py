"""Jobs that run each operator with production settings on the tables in a corpus folder.

The folder contains ``documents.parquet``, ``labels.parquet`` and ``embeddings.parquet``. Where an
operator returns texts or token ids, these jobs return counts and checksums instead, which are
small enough to store and compare between runs.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr

from tillbook.llm import (
    block_max,
    mixing,
    multi_index,
    packing,
    pii,
    repeated_bytes,
    sentence_spans,
    simhash,
    token_shards,
    toxicity,
)
from tillbook.llm.pii_patterns import PATTERN_KINDS
from tillbook.sources.extracts import extract_path
from tillbook.workspace import new_folder

TOXICITY_THRESHOLD = 0.3
SOURCE_WEIGHTS = (1, 2, 3)
SEQUENCE_LENGTH = 4096
PACKING_TOKENIZER = "word_bpe_49k.json"
PACKING_END_ID = 2
SHARD_TOKENIZER = "byte_bpe_50k.json"
SHARD_END_ID = 0


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table from a corpus folder."""
    return spark.read.parquet(extract_path(folder, name))


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return a tokenizer's path in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def is_held_out() -> Column:
    """Return whether a document is in the 25% holdout set, whose labels must not be trained on."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def train_toxicity_model(spark: SparkSession, folder: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on a folder's labelled documents, excluding the holdout set."""
    labels = read_table(spark, folder, "labels").filter(~is_held_out())
    return toxicity.train_toxicity(read_table(spark, folder, "documents"), labels)


def build_corpus_mix_plan(sizes: DataFrame) -> DataFrame:
    """Plan a corpus-sized mix, assigning :data:`SOURCE_WEIGHTS` to sources round-robin."""
    return mixing.plan_mix(sizes, mixing.assign_cyclic_weights(sizes, SOURCE_WEIGHTS))


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's toxicity ``score``, ``predicted`` label and ``held_out`` flag."""
    score = train_toxicity_model(spark, source).score("text").alias("score")
    docs = read_table(spark, source, "documents")
    scored = docs.select("doc_id", is_held_out().alias("held_out"), score)
    return scored.withColumn(
        "predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def nearest_embeddings(
    spark: SparkSession, source: str, every: int = 100, size: int = 10
) -> DataFrame:
    """Find approximate nearest neighbours of embeddings whose id is divisible by ``every``."""
    embeddings = read_table(spark, source, "embeddings")
    queries = embeddings.filter(col("vec_id") % every == 0)
    return multi_index.nearest_neighbours(embeddings, queries, size)


def highest_inner_products(
    spark: SparkSession, source: str, every: int = 50, size: int = 5, scale: int = 256
) -> DataFrame:
    """Find exact top inner products for quantised embeddings whose id is divisible by ``every``."""
    vectors = block_max.quantise(read_table(spark, source, "embeddings"), scale)
    return block_max.top_inner_products(
        vectors, vectors.filter(col("vec_id") % every == 0), size
    )


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's word count, its source's size and target, and the words ``taken``."""
    sizes = mixing.measure(read_table(spark, source, "documents"), mixing.word_count())
    return mixing.count_copies(sizes, build_corpus_mix_plan(sizes)).selectExpr(
        "row.doc_id",
        "row.size",
        "source_size",
        "target",
        "row.size * copies AS taken",
        "copies",
    )


def repeated_byte_removal(
    spark: SparkSession, source: str, length: int = 400
) -> DataFrame:
    """Return per-document statistics for the removal of duplicate ``length``-byte substrings."""
    return texts_without_repeated_bytes(spark, source, length).drop("text")


def texts_without_repeated_bytes(
    spark: SparkSession, source: str, length: int = 400
) -> DataFrame:
    """Return each ``text`` without duplicate ``length``-byte substrings, with removal statistics.

    A removal may split a multi-byte character, whose remaining bytes become U+FFFD in ``text``.
    The counts and ``kept_sha256`` are computed from the raw bytes.
    """
    cleaned = repeated_bytes.remove_repeated_bytes(
        read_table(spark, source, "documents"), length
    )
    return cleaned.selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
        "make_valid_utf8(string(kept)) AS text",
    )


def packed_pieces(
    spark: SparkSession, source: str, tokenizers: str | None = None
) -> DataFrame:
    """Pack tokenized document chunks into sequences and return each chunk's sequence and offset."""
    docs = read_table(spark, source, "documents")
    tokenizer_path = get_tokenizer_path(PACKING_TOKENIZER, tokenizers)
    chunks = packing.tokenize_and_split_documents(
        docs, tokenizer_path, PACKING_END_ID, SEQUENCE_LENGTH
    )
    columns = [
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
    ]
    return packing.assign_to_sequences(chunks.select(*columns), SEQUENCE_LENGTH)


def token_shard_round_trip(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    tokenizers: str | None = None,
) -> DataFrame:
    """Write all documents' token ids to ``target`` as compressed shards, and read them back."""
    docs = read_table(spark, source, "documents")
    tokenizer_path = get_tokenizer_path(SHARD_TOKENIZER, tokenizers)
    target = target or new_folder(spark, "tokens")
    token_shards.write_token_shards(docs, target, tokenizer_path, SHARD_END_ID)
    stored_docs = token_shards.read_documents(spark, target)
    return stored_docs.selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def simhash_components(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the first id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(read_table(spark, source, "documents"))
    return groups.withColumn(
        "fingerprint", expr("lpad(lower(hex(fingerprint)), 16, '0')")
    )


def repeated_sentence_removal(spark: SparkSession, source: str) -> DataFrame:
    """Remove sentence spans that appear earlier in the corpus from each document's text."""
    return sentence_spans.remove_repeated_sentences(
        read_table(spark, source, "documents")
    )


def personal_data_spans(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's PII spans as ``kind:start:end``, with pattern match counts by kind.

    ``base_sha256`` covers only the pattern matches, so it is stable across training runs.
    """

    def build_count_expr(kind: str) -> str:
        return f"bigint(size(filter(base, s -> s.kind = '{kind}'))) AS n_{kind}"

    def build_format_expr(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    docs = read_table(spark, source, "documents")
    pii_spans = docs.select("doc_id", pii.train_pii(docs).spans("text").alias("spans"))
    return pii_spans.withColumn(
        "base", expr("filter(spans, s -> NOT s.added)")
    ).selectExpr(
        "doc_id",
        *map(build_count_expr, PATTERN_KINDS),
        f"sha2({build_format_expr('base')}, 256) AS base_sha256",
        f"{build_format_expr('spans')} AS spans",
    )
