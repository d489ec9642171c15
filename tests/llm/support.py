"""Synthetic documents and embeddings for testing the corpus operators."""

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.support import create_df, collect_tuples
from tillbook.llm.queries import read_table, get_tokenizer_path

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row row_id row_tag score spans size copies copy target fingerprint start length data vector "
    "shard block rank sequence_id offset budget seed toxic other_source"
).split()
_SYLLABLES = "ba de ki lo mu na pe ri so tu wé ña".split()


def generate_text(rng: random.Random, num_words: int) -> str:
    """Generate `num_words` synthetic words, grouped into eight-word sentences."""
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(num_words)
    ]
    return " ".join(
        f"{' '.join(words[i : i + 8]).capitalize()}." for i in range(0, num_words, 8)
    )


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from (doc_id, text) rows and add the conflicting columns."""
    return add_conflicting_columns(create_df(spark, "doc_id bigint, text string", rows))


def embeddings(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from (vec_id, embedding) rows and add the conflicting columns."""
    return add_conflicting_columns(
        create_df(spark, "vec_id bigint, embedding array<double>", rows)
    )


def read_document_texts(spark: SparkSession, corpus_dir: str) -> list[tuple[int, str]]:
    """Return the corpus's (doc_id, text) pairs, sorted by ID."""
    return sorted(
        collect_tuples(
            read_table(spark, corpus_dir, "documents").select("doc_id", "text")
        )
    )


def write_corpus(
    corpus_dir: Path, doc_rows: list[tuple], label_rows: list[tuple]
) -> str:
    """Write (doc_id, text, source) and (doc_id, toxic) rows as Parquet and return the directory."""
    schemas = {
        "documents": {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()},
        "labels": {"doc_id": pa.int64(), "toxic": pa.int32()},
    }
    for (name, columns), rows in zip(schemas.items(), (doc_rows, label_rows)):
        table = pa.Table.from_pylist(
            [dict(zip(columns, row)) for row in rows], pa.schema(columns)
        )
        pq.write_table(table, corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


def encode_reference_ids(
    tokenizer_name: str, texts: Iterable[str | None], eos_id: int
) -> list[list[int]]:
    """Encode each full text with the `tokenizers` library and append the EOS token ID."""
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, eos_id]
        for text in texts
    ]
