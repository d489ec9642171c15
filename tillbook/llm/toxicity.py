"""Score toxicity with a linear model over character n-grams (Wang and Manning, 2012).

Each n-gram feature is scaled by its naive Bayes log-count ratio before logistic regression, which
weakens regularisation for n-grams already strongly associated with one class. Features measure
n-gram density rather than presence, so incidental matches in a long clean text do not add up to a
false positive. N-grams associated with clean text are excluded, so benign words around an insult
do not offset its score.
"""

import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count_if,
    expr,
    greatest,
    lit,
    log,
    try_divide,
    udf,
)

from tillbook.llm.arrays import iter_strings, find_run_starts
from tillbook.llm.rows import bounded_sample, materialise

SHORTEST_GRAM, LONGEST_GRAM = 3, 6
HASH_BITS = 20
# Minimum class association, as a log-likelihood ratio, for an n-gram to be selected as a feature.
MIN_EVIDENCE = 4.0
# Densities are counts per this many characters. Half this value is added to the text length as
# smoothing, so that a single word weighs less than a repeated pattern.
_DENSITY_CHARS = 1000
_BLOCK_CHARS = 2**17
_SEPARATORS = re.compile(r"[^\w ]")


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier holding the selected n-gram hash buckets, their weights and an intercept.

    Each weight is the n-gram's log-count ratio multiplied by its regression coefficient.
    """

    buckets: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, text: Column | str) -> Column:
        """Return the probability that the text as a whole is toxic. Null is treated as empty.

        The score depends only on the text, so other columns are unaffected and duplicate texts get
        the same score.
        """

        def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            extractor = _FeatureExtractor(self.buckets)
            for texts in batches:
                margins = [
                    extractor.of(text) @ self.weights for text in iter_strings(texts)
                ]
                yield pa.array(
                    np.exp(-np.logaddexp(0, -self.intercept - np.array(margins)))
                )

        # Mark the UDF nondeterministic so Spark does not evaluate it twice when a filter follows.
        return arrow_udf(score_batches, "double").asNondeterministic()(text)


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 30_000,
    max_features: int = 2048,
    penalty: float = 3.0,
) -> ToxicityModel:
    """Fit the model on the full text of up to ``max_examples`` sampled, labelled documents.

    ``labels`` has columns ``doc_id`` and ``toxic`` (0 or 1). Null labels and labels with no
    matching document are skipped. Texts are deduplicated and labelled toxic if any duplicate is.
    If either class is missing, the model predicts the smoothed fraction of toxic examples for
    every text, which is 0.1 when there are no examples.
    """
    examples = _sample_examples(docs, labels, max_examples)
    num_examples, num_toxic = examples.agg(F.count("*"), count_if("toxic")).first()
    buckets, ratios = np.zeros(0, np.int64), np.zeros(0)
    if 0 < num_toxic < num_examples:
        buckets, ratios = _select_ngram_features(examples, max_features)
        buckets, ratios = buckets[ratios > 0], ratios[ratios > 0]
    if not len(buckets):
        return ToxicityModel(
            buckets,
            ratios,
            math.log((num_toxic + 0.1) / (num_examples - num_toxic + 0.9)),
        )
    extractor = _FeatureExtractor(buckets)

    @udf(VectorUDT(), useArrow=False)
    def extract_features(text: str) -> SparseVector:
        values = extractor.of(text) * ratios
        return SparseVector(len(values), np.flatnonzero(values), values[values != 0])

    train_df = examples.select(
        extract_features("text").alias("features"),
        col("toxic").cast("double").alias("label"),
    )
    # Standardising the features would undo the log-count ratio scaling.
    estimator = LogisticRegression(
        regParam=penalty / num_examples, standardization=False, maxIter=60
    )
    lr_model = estimator.fit(materialise(train_df))
    return ToxicityModel(
        buckets, ratios * lr_model.coefficients.toArray(), lr_model.intercept
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Keep rows whose toxicity score is below ``threshold``, preserving all columns."""
    return docs.filter(model.score("text") < threshold)


def _sample_examples(docs: DataFrame, labels: DataFrame, size: int) -> DataFrame:
    """Sample distinct ``text`` values with their ``toxic`` labels.

    The sampled labels are broadcast to avoid shuffling the corpus.
    """
    valid_labels_df = labels.select(
        "doc_id", (col("toxic").cast("int") > 0).alias("toxic")
    ).dropna()
    sample_df = broadcast(bounded_sample(valid_labels_df, "doc_id", size))
    texts_df = docs.select("doc_id", coalesce("text", lit("")).alias("text"))
    deduped_df = (
        texts_df.join(sample_df, "doc_id")
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
    )
    # Each task emits a full count table, so more partitions than cores would only add rows.
    return materialise(deduped_df).coalesce(
        docs.sparkSession.sparkContext.defaultParallelism
    )


def _select_ngram_features(
    examples: DataFrame, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``size`` most discriminative hash buckets and their log-count ratios.

    Buckets are ranked by the log-likelihood ratio of their per-class document frequencies. Counts
    are smoothed in proportion to class size, so an unseen n-gram has a log-count ratio of 0.
    """
    counts_df = materialise(
        examples.mapInArrow(
            _count_document_frequencies, "bucket bigint, clean int, toxic int"
        )
        .groupBy("bucket")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    )
    (toxic_prior,) = counts_df.agg(
        try_divide(F.sum("toxic"), F.sum(expr("clean + toxic")))
    ).first()
    if toxic_prior in (None, 0, 1):
        return np.zeros(0, np.int64), np.zeros(0)
    class_stats = [(col("toxic"), toxic_prior), (col("clean"), 1 - toxic_prior)]
    toxic_log_rate, clean_log_rate = (
        log(count / prior + 2) for count, prior in class_stats
    )
    llr = sum(
        count * log(greatest(count, lit(1)) / (expr("clean + toxic") * prior))
        for count, prior in class_stats
    )
    top_df = (
        counts_df.filter(llr >= MIN_EVIDENCE).orderBy(llr.desc(), "bucket").limit(size)
    )
    buckets, ratios = (
        top_df.select("bucket", toxic_log_rate - clean_log_rate).toArrow().columns
    )
    return buckets.to_numpy(), ratios.to_numpy()


def _count_document_frequencies(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count the clean and toxic documents containing each hash bucket within a partition."""
    counts = np.zeros((2, 2**HASH_BITS), np.int32)
    for batch in batches:
        for text, is_toxic in zip(
            iter_strings(batch["text"]), batch["toxic"].to_pylist()
        ):
            doc_buckets = np.zeros(0, np.uint32)
            for buckets in _hash_ngrams(text):
                doc_buckets = np.sort(np.concatenate([doc_buckets, buckets]))
                doc_buckets = doc_buckets[find_run_starts(doc_buckets)]
            counts[int(is_toxic)][doc_buckets] += 1
    nonzero = np.flatnonzero(counts.any(axis=0))
    yield pa.record_batch(
        {"bucket": nonzero, "clean": counts[0, nonzero], "toxic": counts[1, nonzero]}
    )


def _hash_ngrams(text: str) -> Iterator[np.ndarray]:
    """Yield the n-gram hash buckets of each block of text, normalising case and separators."""
    normalised = f" {_SEPARATORS.sub(' ', text.lower())} "
    for start in range(0, len(normalised), _BLOCK_CHARS):
        block = normalised[start : start + _BLOCK_CHARS + LONGEST_GRAM - 1]
        code_points = np.frombuffer(block.encode("utf-32-le"), np.uint32)
        hashes = code_points * 0x9E3779B1
        hashes_by_length = []
        for length in range(2, LONGEST_GRAM + 1):
            hashes = (
                (hashes ^ hashes >> 15)[:-1] + code_points[length - 1 :]
            ) * 0x9E3779B1
            if length >= SHORTEST_GRAM:
                hashes_by_length.append(hashes[:_BLOCK_CHARS])
        yield np.concatenate(hashes_by_length) >> (32 - HASH_BITS)


class _FeatureExtractor:
    """Converts text to a vector of n-gram log densities for the selected hash buckets."""

    def __init__(self, buckets: np.ndarray):
        self._size = len(buckets)
        self._slots = np.full(2**HASH_BITS, self._size, np.min_scalar_type(self._size))
        self._slots[buckets] = np.arange(self._size)

    def of(self, text: str) -> np.ndarray:
        counts = np.zeros(self._size)
        for buckets in _hash_ngrams(text):
            indices = self._slots.take(buckets)
            counts += np.bincount(indices[indices < self._size], minlength=self._size)
        density_scale = _DENSITY_CHARS / (len(text) + _DENSITY_CHARS / 2)
        return np.log1p(counts * density_scale, out=counts, where=counts > 0)
