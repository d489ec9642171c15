"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the output of the previous stage, and the corpus directory. All
stages except the last preserve the document schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tillbook.llm import mixing, packing, pii, queries, simhash, toxicity
from tillbook.llm.rows import materialise


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a classifier trained on the corpus's labelled documents."""
    model = queries.train_toxicity_model(spark, sf_dir)
    return toxicity.drop_toxic(docs, model, queries.TOXICITY_THRESHOLD)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each group of exact and near duplicates."""
    return simhash.drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars`."""
    redacted_df = docs.withColumn("text", pii.train_pii(docs).redacted("text"))
    return redacted_df.withColumn("n_chars", length("text").cast("bigint"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. Upsampled documents appear once per copy."""
    return mixing.apply_mix(
        docs, queries.build_corpus_mix_plan(mixing.measure(docs, mixing.word_count()))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning chunks with token IDs, sequence ID and offset."""
    tokenizer_path = queries.get_tokenizer_path(queries.PACKING_TOKENIZER)
    return packing.pack_documents(
        docs, tokenizer_path, queries.PACKING_END_ID, queries.SEQUENCE_LENGTH
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("pii", redact_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, materialising each stage's output as Parquet."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        docs = materialise(stage_fn(spark, docs, sf_dir))
    return docs
