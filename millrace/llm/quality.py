"""A text quality classifier trained with positive-unlabelled (PU) learning, without negative labels.

The unlabelled corpus is a mixture of positive (high-quality) and negative texts. A ranking model
scores texts by similarity to the trusted examples, and the class prior is estimated from the score
distribution of the whole corpus (Garg et al., "Mixture Proportion Estimation and PU Learning",
2021). Given the prior, the negative-class risk is the risk on the mixture minus the positives'
contribution. The classifier minimises the total risk, with that difference clamped at zero (Kiryo
et al., "Positive-Unlabeled Learning with Non-Negative Risk Estimator", 2017).
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.quality_features import FEATURE_COUNT, extract_text_features
from millrace.llm.tasks import map_texts
from millrace.llm.texts import to_binary_array, utf8_bytes
from millrace.operators.joins import lookup_join
from millrace.storage.scratch import materialize

_RANK_BINS = 1000
_TRAINING_STEPS = 400
_LEARNING_RATE = 0.3
_CONFIDENCE_DELTA = 0.1

GradientFn = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class QualityModel:
    """A linear model: its ``weights`` (intercept last) and the positive-class ``prior``."""

    weights: np.ndarray
    prior: float

    def score(self, text: Column | str) -> Column:
        """Return a quality score from 0 to 1, where 0.5 or above means high quality.

        Null texts and texts without words score 0. The score depends only on the text, which is
        never truncated.
        """
        return map_texts(text, self._scores, "double")

    def _scores(self, texts: pa.Array) -> pa.Array:
        features = extract_text_features(texts)
        return pa.array(
            np.where(features.any(axis=1), _predict(features, self.weights), 0.0)
        )


def fit_quality_model(
    docs: DataFrame, trusted: DataFrame, sample_size: int = 20_000
) -> QualityModel:
    """Train a quality model on ``docs``, using the ``doc_id`` values in ``trusted`` as positives.

    The weights are fitted on at most ``sample_size`` trusted texts and ``sample_size`` corpus
    texts, sampled by hash. The prior is estimated from all texts.

    Only ``doc_id`` and ``text`` are read. Texts are deduplicated, texts without words are dropped,
    and rows with a null id are treated as unlabelled. If there are no trusted texts, training is
    skipped and every text with at least one word scores 0.5.
    """
    trusted_ids = trusted.select("doc_id").distinct().withColumn("trusted", F.lit(True))
    features_df = docs.select(
        "doc_id", map_texts("text", _serialize_features, "binary").alias("features")
    )
    features_df = lookup_join(features_df, trusted_ids, ["doc_id"]).groupBy("features")
    features_df = materialize(
        features_df.agg((F.count("trusted") > 0).alias("trusted"))
    ).dropna()
    total_count, trusted_count = features_df.agg(
        F.count("*"), F.count_if("trusted")
    ).first()
    if not trusted_count:
        return QualityModel(np.zeros(FEATURE_COUNT + 1), 1.0)

    positives = _sample_features(
        features_df.filter("trusted"), trusted_count, sample_size
    )
    unlabelled = _sample_features(features_df, total_count, sample_size)
    prior = estimate_prior(
        *_rank_histograms(features_df, _fit_rankers(positives, unlabelled))
    )
    weights = _fit(positives, unlabelled, lambda p, u: risk_gradient(p, u, prior))
    return QualityModel(weights, prior)


def estimate_prior(positives: np.ndarray, unlabelled: np.ndarray) -> float:
    """Estimate the positive-class prior from two score histograms in ascending score order.

    Above a threshold that negatives rarely reach, the corpus's tail fraction equals the prior times
    the positives' tail fraction. The threshold that minimises the upper confidence bound on that
    ratio is used. Two standard errors are subtracted, because overestimating the prior admits
    low-quality texts while a slight underestimate is harmless.
    """
    totals = np.array([positives.sum(), unlabelled.sum()])
    tail_fractions = (
        np.cumsum([positives[::-1], unlabelled[::-1]], axis=1) / totals[:, None]
    )
    positive_tail, unlabelled_tail = tail_fractions[:, tail_fractions[0] > 0]
    margin = np.sqrt(np.log(4 / _CONFIDENCE_DELTA) / (2 * totals)).sum()
    best_bin = np.argmin((unlabelled_tail + margin) / positive_tail)
    prior = min(unlabelled_tail[best_bin] / positive_tail[best_bin], 1.0)
    return float(max(prior - 2 * np.sqrt(prior * (1 - prior) / totals[1]), prior / 2))


def risk_gradient(
    positives: np.ndarray, unlabelled: np.ndarray, prior: float
) -> GradientFn:
    """Return the gradient function of the non-negative PU risk under the sigmoid loss."""

    def gradient(weights: np.ndarray) -> np.ndarray:
        p_scores = _sigmoid(positives @ weights)
        u_scores = _sigmoid(unlabelled @ weights)
        positive_grad = prior * (p_scores * (1 - p_scores)) @ positives / len(positives)
        if u_scores.mean() < prior * p_scores.mean():
            return -positive_grad
        return (u_scores * (1 - u_scores)) @ unlabelled / len(
            unlabelled
        ) - 2 * positive_grad

    return gradient


def _fit_rankers(positives: np.ndarray, unlabelled: np.ndarray) -> list[np.ndarray]:
    """Cross-fit a ranker for each of two folds, training it only on the other fold.

    A ranker scoring its own training data would favour trusted texts and underestimate the prior.
    """
    rankers = []
    for fold in (0, 1):
        train_sets = [
            rows[_assign_folds(rows) != fold] for rows in (positives, unlabelled)
        ]
        can_fit = all(map(len, train_sets))
        rankers.append(
            _fit(*train_sets, _ranking_gradient)
            if can_fit
            else np.zeros(FEATURE_COUNT + 1)
        )
    return rankers


def _assign_folds(features: np.ndarray) -> np.ndarray:
    return features.view(np.int32).sum(axis=1) % 2


def _rank_bins(features: np.ndarray, rankers: list[np.ndarray]) -> np.ndarray:
    scores = np.choose(
        _assign_folds(features), [_predict(features, ranker) for ranker in rankers]
    )
    return (scores * _RANK_BINS).astype(np.int64)


def _ranking_gradient(positives: np.ndarray, unlabelled: np.ndarray) -> GradientFn:
    """Return the logistic loss gradient function for classifying positive vs. unlabelled texts."""

    def gradient(weights: np.ndarray) -> np.ndarray:
        p_scores = _sigmoid(positives @ weights)
        u_scores = _sigmoid(unlabelled @ weights)
        return (p_scores - 1) @ positives / len(
            positives
        ) + u_scores @ unlabelled / len(unlabelled)

    return gradient


def _fit(
    positives: np.ndarray,
    unlabelled: np.ndarray,
    objective: Callable[[np.ndarray, np.ndarray], GradientFn],
) -> np.ndarray:
    """Minimise the objective with Adam, decaying the learning rate linearly to zero.

    L2 regularisation is stronger when there are fewer positives.
    """
    mean = unlabelled.mean(axis=0)
    gradient_fn = objective(
        *(
            np.insert(rows - mean, FEATURE_COUNT, 1, axis=1)
            for rows in (positives, unlabelled)
        )
    )
    l2_penalty = np.append(np.full(FEATURE_COUNT, 0.1 / len(positives)), 0)
    weights, first_moment, second_moment = np.zeros((3, FEATURE_COUNT + 1))
    for step in range(1, _TRAINING_STEPS + 1):
        grad = gradient_fn(weights.astype(np.float32)) + l2_penalty * weights
        first_moment += 0.1 * (grad - first_moment)
        second_moment += 0.01 * (grad**2 - second_moment)
        update = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
        weights -= _LEARNING_RATE * (1 - step / _TRAINING_STEPS) * update
    weights[-1] -= mean @ weights[:-1]
    return weights


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _predict(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return _sigmoid((features * weights[:-1]).sum(axis=1) + weights[-1])


def _serialize_features(texts: pa.Array) -> pa.Array:
    features = extract_text_features(texts)
    serialized = to_binary_array(
        features.ravel(), np.arange(len(texts) + 1) * FEATURE_COUNT
    )
    return pc.if_else(features.any(axis=1), serialized.cast(pa.binary()), None)


def _deserialize_features(serialized: pa.Array) -> np.ndarray:
    return utf8_bytes(serialized)[0].view(np.float32).reshape(-1, FEATURE_COUNT)


def _sample_features(
    features_df: DataFrame, row_count: int, sample_size: int
) -> np.ndarray:
    """Collect the features of the ``sample_size`` rows with the smallest hashes.

    Each task pre-filters by hash, so only likely candidates reach the sort.
    """
    sample_key = F.xxhash64("features") / 2.0**64 + 0.5
    candidates = features_df.select("features").filter(
        sample_key <= (1.1 * sample_size + 100) / row_count
    )
    return _deserialize_features(
        candidates.orderBy(sample_key).limit(sample_size).toArrow()[0].combine_chunks()
    )


def _rank_histograms(features_df: DataFrame, rankers: list[np.ndarray]) -> np.ndarray:
    """Return histograms of ranker scores for the trusted texts and for all texts."""

    @F.arrow_udf("bigint")
    def rank_bin(serialized: pa.Array) -> pa.Array:
        return pa.array(_rank_bins(_deserialize_features(serialized), rankers))

    by_bin = features_df.select(rank_bin("features").alias("bin"), "trusted").groupBy(
        "bin"
    )
    histograms = np.zeros((2, _RANK_BINS + 1))
    for bin_index, *counts in by_bin.agg(F.count_if("trusted"), F.count("*")).collect():
        histograms[:, bin_index] = counts
    return histograms
