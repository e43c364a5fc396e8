"""A quality classifier: kernel ridge regression on text statistics, calibrated to probabilities.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel. The normal equations
are accumulated per partition, so training uses every labelled document and shuffles only
model-sized data. Isotonic regression then maps leave-one-out scores to probabilities, which keeps
a document's own label from leaking into its calibration score.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slopefit.errors import InvalidParams
from slopefit.functions.hashing import DEFAULT_SEED
from slopefit.llm.relational import identified_texts
from slopefit.llm.text_statistics import STATISTICS, text_statistics
from slopefit.operators.joins import prefilter_by_keys
from slopefit.sources.files import materialize

_BLOCK_ROWS = 2048

# For calibration, scores are clipped to [-1, 2] and rounded to this many bins per unit.
_SCORE_BINS = 1000

# Lower bound on the standardization scale, so near-constant statistics are not over-amplified.
_MIN_SCALE = 0.05


@dataclass(frozen=True)
class FourierFeatures:
    """A feature map whose dot products approximate a Gaussian kernel, plus an intercept term."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(cls, scales: np.ndarray, n_features: int, seed: int) -> "FourierFeatures":
        """Sample random features for the kernel exp(-|(x - y) / scales|^2 / 2)."""
        rng = np.random.default_rng(seed)
        frequencies = rng.standard_normal((len(scales), n_features)) / scales[:, None]
        return cls(frequencies, rng.uniform(0, 2 * np.pi, n_features))

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        cosines = np.cos(statistics @ self.frequencies + self.phases) * np.sqrt(
            2 / len(self.phases)
        )
        return np.column_stack([cosines, np.ones(len(cosines))])


@dataclass(frozen=True)
class QualityModel:
    """Ridge `weights` on `features`, with an isotonic calibration of `knots` to `probabilities`."""

    features: FourierFeatures
    weights: np.ndarray
    knots: np.ndarray
    probabilities: np.ndarray

    def probability(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text in a block, or 0 if it has no words."""
        statistics = text_statistics(texts)
        scores = self.features(statistics) @ self.weights
        has_words = statistics[:, STATISTICS.index("words")] > 0
        return np.where(
            has_words, np.interp(scores, self.knots, self.probabilities), 0
        ).round(9)

    def transform(self, documents: DataFrame, threshold: float = 0.3) -> DataFrame:
        """Add `score` in [0, 1] and `predicted` (1 if `score >= threshold`), without a shuffle.

        Scores depend only on the text, so identical texts get the same score. Null and blank texts
        score 0. Existing columns with an output column's name are overwritten.
        """

        @F.arrow_udf("double")
        def score_texts(texts: pa.Array) -> pa.Array:
            starts = range(0, max(len(texts), 1), _BLOCK_ROWS)
            scores = [
                self.probability(texts[start : start + _BLOCK_ROWS]) for start in starts
            ]
            return pa.array(np.concatenate(scores))

        scored = documents.withColumn(
            "score", score_texts(F.col("text").cast("string"))
        )
        return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _build_training_examples(
    documents: DataFrame, labels: DataFrame, label_col: str
) -> DataFrame:
    """Return `statistics, label` for labelled documents that have words, without shuffling text."""

    def extract_statistics(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pa.array(
                list(text_statistics(batch["text"])), pa.list_(pa.float64())
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "statistics": rows})

    doc_labels = labels.select("doc_id", F.col(label_col).cast("double").alias("label"))
    doc_labels = (
        doc_labels.filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
    )
    texts = prefilter_by_keys(identified_texts(documents), doc_labels, "doc_id")
    doc_stats = texts.mapInArrow(
        extract_statistics, "doc_id long, statistics array<double>"
    )
    doc_stats = doc_stats.filter(
        F.col("statistics")[STATISTICS.index("words")] > 0
    ).distinct()
    return materialize(
        doc_stats.join(doc_labels, "doc_id").drop("doc_id"), "quality-examples"
    )


def _feature_blocks(
    batches: Iterable[pa.RecordBatch], features: FourierFeatures
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        for start in range(0, len(batch), _BLOCK_ROWS):
            block = batch[start : start + _BLOCK_ROWS]
            statistics = (
                block["statistics"].flatten().to_numpy().reshape(len(block), -1)
            )
            yield features(statistics), block["label"].to_numpy()


def _normal_equations(
    examples: DataFrame, features: FourierFeatures
) -> tuple[np.ndarray, np.ndarray]:
    """Compute Z^T Z and Z^T y by summing within partitions, then element-wise across them."""
    width = len(features.phases) + 2

    def accumulate_gram(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((width, width))
        for block in map(np.column_stack, _feature_blocks(batches, features)):
            gram += block.T @ block
        flat_idx = np.flatnonzero(np.triu(gram))
        yield pa.record_batch({"cell": flat_idx, "value": gram.ravel()[flat_idx]})

    partial_sums = examples.mapInArrow(accumulate_gram, "cell long, value double")
    sums = partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    gram = np.zeros((width, width))
    gram.flat[sums["cell"].to_numpy()] = sums["value"].to_numpy()
    gram += np.triu(gram, 1).T
    return gram[:-1, :-1], gram[:-1, -1]


def _leave_one_out_histogram(
    examples: DataFrame,
    features: FourierFeatures,
    weights: np.ndarray,
    inverse: np.ndarray,
) -> list[tuple[float, int, float]]:
    """Return `(score, n_examples, n_positives)` bins of leave-one-out scores, sorted by score."""

    def score_leave_one_out(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block, labels in _feature_blocks(batches, features):
            leverage = ((block @ inverse) * block).sum(axis=1)
            scores = ((block @ weights - leverage * labels) / (1 - leverage)).clip(
                -1, 2
            )
            bins = np.round(scores * _SCORE_BINS)
            yield pa.record_batch({"score": bins / _SCORE_BINS, "label": labels})

    scored = examples.mapInArrow(score_leave_one_out, "score double, label double")
    return sorted(scored.groupBy("score").agg(F.count("*"), F.sum("label")).collect())


def isotonic_fit(
    histogram: Iterable[tuple[float, int, float]],
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic regression with the pool adjacent violators algorithm.

    Takes `(score, n_examples, n_positives)` bins in ascending score order, and returns the scores
    and their fitted positive rates.
    """
    knots, pools = [], []
    for score, n_examples, n_positives in histogram:
        knots.append(score)
        pool = np.array([1, n_examples, n_positives], float)
        while pools and pools[-1][2] * pool[1] >= pool[2] * pools[-1][1]:
            pool += pools.pop()
        pools.append(pool)
    n_bins, n_examples, n_positives = np.transpose(pools)
    return np.array(knots), np.repeat(n_positives / n_examples, n_bins.astype(int))


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    n_features: int = 384,
    bandwidth: float = 1.5,
    ridge: float = 0.1,
    seed: int = DEFAULT_SEED,
) -> QualityModel:
    """Train a text classifier on the 0/1 column `label_col` of `labels`, joined on `doc_id`.

    The kernel's width is `bandwidth` times the typical distance of a text from the mean of the
    standardized statistics.

    Other label values, null ids and texts without words are dropped. Duplicate rows count once, and
    labels are averaged per document. If only one class is present, every text with words gets that
    class as its score. With no training examples, the score is 0.5.
    """
    if n_features < 1 or bandwidth <= 0 or ridge <= 0:
        raise InvalidParams("n_features, bandwidth and ridge must be positive")
    examples = _build_training_examples(documents, labels, label_col)
    stddevs = examples.agg(
        *(F.stddev_pop(F.col("statistics")[i]) for i in range(len(STATISTICS)))
    )
    scales = np.array([max(stddev or 0, _MIN_SCALE) for stddev in stddevs.first()])
    features = FourierFeatures.draw(
        scales * bandwidth * np.sqrt(len(scales)), n_features, seed
    )

    gram, moments = _normal_equations(examples, features)
    inverse = np.linalg.inv(gram + ridge * np.eye(len(gram)))
    weights = inverse @ moments
    histogram = _leave_one_out_histogram(examples, features, weights, inverse)
    return QualityModel(features, weights, *isotonic_fit(histogram or [(0.0, 2, 1.0)]))
