"""A quality classifier trained on pairwise preferences (Bradley and Terry, 1952).

A text's Bradley-Terry strength is a weighted sum of its features, and the probability that one text is preferred to
another is the logistic function of the difference in strength. The weights minimise the logistic loss on the feature
differences of preference pairs. Strengths only define a ranking, so the rejection cutoff is a quantile of the strengths
of all documents, estimated from a fixed-size histogram.
"""

import math
import string
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    broadcast,
    col,
    exp,
    floor,
    greatest,
    least,
    lit,
    transform,
    xxhash64,
)

from ticketlake.llm.columns import bounded_sample, unique_column_name, sanitize_text
from ticketlake.llm.workers import as_bytes, batch_udf
from ticketlake.sources.scratch import materialize

# Character classes whose relative frequencies in a text are used as features.
_CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "stops_and_commas": ".,",
    "exclamations": "!?",
    "symbols": "#$%&*+<=>@\\^_`{|}~",
    "line_ends": "\n",
}
_BYTE_CLASS_MATRIX = np.array(
    [
        [chr(byte) in chars for chars in _CHARACTER_CLASSES.values()]
        for byte in range(256)
    ],
    float,
)

FEATURES = (
    *_CHARACTER_CLASSES,
    "log_words",
    "log_word_bytes",
    "short_words",
    "commonest_word",
    "vocabulary_growth",
    "repeated_windows",
    "repeated_lines",
)

_HISTOGRAM_BINS = 1 << 16
_PAIRS_PER_EXAMPLE = 8
_L2_PENALTY = 1e-4


def extract_text_features(text: bytes) -> np.ndarray:
    """Compute the language-agnostic `FEATURES` over the full text. Return zeros if it has no words."""
    words = text.split()
    if not words:
        return np.zeros(len(FEATURES))
    counts = Counter(words)
    lengths = np.fromiter(map(len, counts), int)
    frequencies = np.fromiter(counts.values(), int)
    lines = [line for line in text.split(b"\n") if line.strip()]
    word_features = [
        math.log(len(words)),
        math.log(lengths @ frequencies / len(words)),
        frequencies[(lengths > 1) & (lengths < 4)].sum() / len(words),
        (frequencies.max() - 1) / len(words),
        math.log1p(len(counts)) / math.log1p(len(words)),
        (max(len(words) - 2, 0) - len(set(zip(words, words[1:], words[2:]))))
        / len(words),
        1 - len(set(lines)) / len(lines),
    ]
    char_features = (
        np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        @ _BYTE_CLASS_MATRIX
        / len(text)
    )
    return np.concatenate([char_features, word_features])


def _extract_batch_features(texts: pa.Array) -> pa.Array:
    return pa.array(
        [extract_text_features(text) for text in as_bytes(texts)],
        pa.list_(pa.float64()),
    )


def _build_features_column(spark: SparkSession, column: str = "text") -> Column:
    return batch_udf(spark, lambda: _extract_batch_features, "array<double>")(
        sanitize_text(column)
    )


def _to_feature_matrix(rows: list, field: str) -> np.ndarray:
    return np.array([row[field] for row in rows], float).reshape(-1, len(FEATURES))


@dataclass(frozen=True)
class Ranker:
    """A linear ranking model that clips each feature to the range seen in training."""

    weights: tuple[float, ...]
    lowest: tuple[float, ...]
    highest: tuple[float, ...]

    @classmethod
    def fit(cls, winners: np.ndarray, losers: np.ndarray) -> "Ranker":
        """Fit on the features of preference pairs with Newton's method. With no pairs, all texts get equal strength."""
        if not len(winners):
            return cls(*[(0.0,) * len(FEATURES)] * 3)
        features = np.concatenate([winners, losers])
        scale = np.maximum(features.std(axis=0), 1e-6)
        differences = (winners - losers) / scale
        weights = np.zeros(len(FEATURES))
        for _ in range(100):
            misrank_prob = 0.5 - 0.5 * np.tanh(differences @ weights / 2)
            gradient = (
                differences.T @ misrank_prob / len(misrank_prob) - _L2_PENALTY * weights
            )
            hessian = (
                (differences.T * (misrank_prob * (1 - misrank_prob)))
                @ differences
                / len(misrank_prob)
            )
            step = np.linalg.solve(
                hessian + _L2_PENALTY * np.eye(len(weights)), gradient
            )
            weights += step / max(1.0, np.linalg.norm(step))
            if np.abs(step).max() < 1e-9:
                break
        return cls(
            *(
                tuple(arr.tolist())
                for arr in (weights / scale, features.min(axis=0), features.max(axis=0))
            )
        )

    def strengths(self, features: np.ndarray) -> np.ndarray:
        """Compute the strength of each row of a feature matrix."""
        return np.clip(features, self.lowest, self.highest) @ self.weights

    def strength(self, spark: SparkSession) -> Column:
        """Build an expression that computes the strength of the `text` column."""
        weights, mins, maxs = (
            lit(list(values)) for values in (self.weights, self.lowest, self.highest)
        )
        terms = transform(
            _build_features_column(spark),
            lambda x, i: weights[i] * least(greatest(x, mins[i]), maxs[i]),
        )
        return aggregate(terms, lit(0.0), lambda total, term: total + term)

    def span(self) -> float:
        """Return the maximum possible difference between two strengths."""
        return float(np.abs(self.weights) @ np.subtract(self.highest, self.lowest))


def fit_preferences(pairs: DataFrame, max_pairs: int = 100_000) -> Ranker:
    """Fit a ranker on at most `max_pairs` text pairs (`preferred`, `other`), such as annotator preferences."""
    spark = pairs.sparkSession
    sample_df = bounded_sample(pairs.select("preferred", "other"), max_pairs // 2)
    rows = sorted(
        sample_df.select(
            *(
                _build_features_column(spark, name).alias(name)
                for name in sample_df.columns
            )
        ).collect()
    )
    return Ranker.fit(
        _to_feature_matrix(rows, "preferred"), _to_feature_matrix(rows, "other")
    )


@dataclass(frozen=True)
class StrengthQuantiles:
    """The quantile function of a corpus: `shares[i]` is the fraction of documents with strength below `cuts[i]`.

    Each cutoff is the midpoint between two non-empty histogram bins, which are `gaps[i]` apart.
    """

    shares: np.ndarray
    cuts: np.ndarray
    gaps: np.ndarray

    @classmethod
    def of(cls, docs: DataFrame, strength: Column, span: float) -> "StrengthQuantiles":
        """Build quantiles from a fixed-size histogram of `strength` over all `docs`. `span` bounds its range."""
        width = (span or 1.0) / _HISTOGRAM_BINS
        binned_df = docs.select(floor(strength / width).alias("bin"))
        bins, counts = np.array(
            sorted(binned_df.groupBy("bin").count().collect()) or [(0, 1)]
        ).T
        centres = (bins + 0.5) * width
        cutoffs = np.concatenate(
            [
                [centres[0] - width - 1],
                (centres[:-1] + centres[1:]) / 2,
                [centres[-1] + width + 1],
            ]
        )
        return cls(
            np.cumsum([0, *counts]) / counts.sum(), cutoffs, np.pad(np.diff(centres), 1)
        )

    def quantile(self, fraction: float) -> float:
        """Return the cutoff with at most `fraction` of the documents below it. Ties at the boundary all stay above."""
        if not 0 <= fraction <= 1:
            raise ValueError("a share must be from 0 to 1")
        return float(
            self.cuts[np.searchsorted(self.shares, fraction, side="right") - 1]
        )

    def best_share(self, positives: np.ndarray, negatives: np.ndarray) -> float:
        """Return the rejection rate that misclassifies the fewest of these strengths, breaking ties by widest gap."""
        errors = (
            np.searchsorted(np.sort(positives), self.cuts)
            + len(negatives)
            - np.searchsorted(np.sort(negatives), self.cuts)
        )
        return float(self.shares[np.lexsort((-self.gaps, errors))[0]])


@dataclass(frozen=True)
class QualityClassifier:
    """A ranker with a minimum passing strength, `cut`, which maps to the score `threshold`."""

    ranker: Ranker
    cut: float
    threshold: float = 0.3

    def score(self, docs: DataFrame) -> DataFrame:
        """Add `score` (0 to 1, increasing with strength) and `predicted` (1 if `score >= threshold`, else 0).

        Scores depend only on the text, so identical texts get the same score. Null text is treated as empty. Existing
        columns with the output names are overwritten.
        """
        return self._rank(docs).scores()

    def keep(self, docs: DataFrame) -> DataFrame:
        """Return the rows with strength at or above the cutoff, unchanged."""
        return self._rank(docs).kept()

    def _rank(self, docs: DataFrame) -> "RankedCorpus":
        strength_col = unique_column_name(docs, "strength")
        return RankedCorpus(
            self,
            docs.withColumn(strength_col, self.ranker.strength(docs.sparkSession)),
            strength_col,
        )


@dataclass(frozen=True)
class RankedCorpus:
    """A classifier and the `rows` it ranked. `strength` names the temporary column that holds their strengths."""

    classifier: QualityClassifier
    rows: DataFrame
    strength: str

    def scores(self) -> DataFrame:
        """Return the rows with `score` and `predicted` added, as described in `QualityClassifier.score`."""
        threshold = self.classifier.threshold
        odds_against = exp(self.classifier.cut - col(self.strength)) * (
            1 / threshold - 1
        )
        scored_df = self.rows.withColumn("score", 1 / (1 + odds_against)).drop(
            self.strength
        )
        return scored_df.withColumn(
            "predicted", (col("score") >= threshold).cast("int")
        )

    def kept(self) -> DataFrame:
        """Return the rows with strength at or above the cutoff, without the temporary column."""
        return self.rows.filter(col(self.strength) >= self.classifier.cut).drop(
            self.strength
        )


def rank_corpus(
    docs: DataFrame,
    labels: DataFrame,
    carried: Sequence[str] = ("*",),
    reject_share: float | None = None,
    max_examples: int = 20_000,
    seed: int = 0,
) -> RankedCorpus:
    """Train on `labels` (`doc_id`, `quality` 0 or 1), rank `docs`, and set the cutoff at the `reject_share` quantile.

    Up to `max_examples` labelled documents are sampled by a seeded hash and combined into positive/negative pairs.
    If `reject_share` is None, the quantile that best matches their labels is used. Null ids and labels are ignored.
    Conflicting labels are resolved by majority vote, and ties are excluded from training. If no pair can be formed,
    all documents get the same strength and are kept. Empty input returns no rows.

    Feature extraction dominates the cost, so the strengths are materialized with the `carried` columns and reused
    both to compute the quantile and to classify the rows.
    """
    positives, negatives = _sample_training_features(docs, labels, max_examples, seed)
    rng = np.random.default_rng(seed)
    n_pairs = (
        _PAIRS_PER_EXAMPLE * (len(positives) + len(negatives))
        if len(positives) and len(negatives)
        else 0
    )
    ranker = Ranker.fit(rng.choice(positives, n_pairs), rng.choice(negatives, n_pairs))

    strength_col = unique_column_name(docs, "strength")
    ranked_df = materialize(
        docs.select(*carried, ranker.strength(docs.sparkSession).alias(strength_col))
    )
    quantiles = StrengthQuantiles.of(ranked_df, col(strength_col), ranker.span())
    if reject_share is None:
        reject_share = (
            quantiles.best_share(
                ranker.strengths(positives), ranker.strengths(negatives)
            )
            if n_pairs
            else 0.0
        )
    return RankedCorpus(
        QualityClassifier(ranker, quantiles.quantile(reject_share)),
        ranked_df,
        strength_col,
    )


def train_classifier(
    docs: DataFrame, labels: DataFrame, **options
) -> QualityClassifier:
    """Train a classifier calibrated on `docs` for use on new documents. `options` are passed to `rank_corpus`."""
    return rank_corpus(docs, labels, carried=(), **options).classifier


def _sample_training_features(
    docs: DataFrame, labels: DataFrame, max_examples: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return positive and negative feature matrices, with one row per id and at most `max_examples` rows in total."""
    mean_labels_df = (
        labels.groupBy("doc_id")
        .agg(avg("quality").alias("grade"))
        .filter(col("grade") != 0.5)
    )
    matched_df = mean_labels_df.join(docs.select("doc_id").distinct(), "doc_id")
    sample_df = matched_df.orderBy(xxhash64(lit(seed), "doc_id"), "doc_id").limit(
        max_examples
    )
    texts = docs.select("doc_id", "text").join(broadcast(sample_df), "doc_id")
    features_df = texts.select(
        "doc_id", "grade", _build_features_column(docs.sparkSession).alias("features")
    )
    rows = sorted(
        features_df.groupBy("doc_id", "grade")
        .agg(F.min("features").alias("features"))
        .collect()
    )
    features = _to_feature_matrix(rows, "features")
    is_positive = np.array([row.grade > 0.5 for row in rows], bool)
    return features[is_positive], features[~is_positive]
