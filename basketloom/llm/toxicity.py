"""Toxicity grading with cumulative-link ordinal regression (McCullagh, 1980).

Each text gets one score, a weighted sum of its sparse features, and increasing thresholds separate the grades:
P(grade > k) = sigmoid(score - threshold k). All grades share the weights, so the rare severe grades benefit from the
many mild examples, and the grade probabilities are always consistent.

The features of a text are its lowercased words and their stems. Feature values are log-scaled counts, boosted for
short texts. Weights are non-negative, so no amount of benign text can cancel out toxic features.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    broadcast,
    col,
    count_if,
    lit,
    xxhash64,
)

from basketloom.llm.arrays import Lists
from basketloom.llm.documents import sanitized_text
from basketloom.llm.words import NON_ALPHANUMERIC, Words, hash_bytes, slice_text_batches
from basketloom.sources.scratch import materialize

_STEM_BYTES = (4, 6)

# Feature counts are doubled in a text of this many words. The multiplier approaches 1 for much longer texts.
_SHORT_TEXT_WORDS = 100

# A candidate feature must be at least this many times as frequent in toxic examples as in clean ones.
_MIN_LIFT = 2

_TRAINING_STEPS = 400
_LEARNING_RATE = 0.2


@dataclass(frozen=True)
class TrainingSettings:
    """The model is fitted on at most ``max_examples`` distinct labelled texts, sampled by hash, using all their
    candidate features. ``penalty`` is the L1 strength, relative to the loss summed over examples, and selects features.
    """

    max_examples: int = 40_000
    penalty: float = 1.0


def _extract_features(texts: pa.Array) -> Lists:
    """Return the hashes of each text's words and their stems."""
    words = Words.split(pc.utf8_lower(texts), separators=NON_ALPHANUMERIC)
    lengths = words.ends - words.starts
    stems = (
        hash_bytes(words.data, words.starts, np.minimum(lengths, size)) + size
        for size in _STEM_BYTES
    )
    features = np.stack([words.hashes.values, *stems], axis=1)
    return Lists(features.ravel(), features.shape[1] * words.offsets)


def _lookup_features(vocabulary: pd.Index, texts: pa.Array) -> tuple[Lists, np.ndarray]:
    """Return the indices and values of each text's in-vocabulary features."""
    features = _extract_features(texts)
    known_features, counts = features.where(
        vocabulary.get_indexer(features.values) >= 0
    ).distinct_hashes()
    word_counts = features.sizes[known_features.owners] / (1 + len(_STEM_BYTES))
    return known_features.with_values(
        vocabulary.get_indexer(known_features.values)
    ), np.log1p(counts * (1 + _SHORT_TEXT_WORDS / word_counts))


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


@dataclass(frozen=True)
class SeverityModel:
    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def exceedance(self, text: Column) -> Column:
        """Return an array column of P(grade > k) for k = 0, 1, and so on."""

        @arrow_udf("array<double>")
        def predict_exceedance(texts: pa.Array) -> pa.Array:
            vocabulary, scores = pd.Index(self.features), []
            for batch in slice_text_batches([pa.record_batch({"text": texts})]):
                feature_indices, values = _lookup_features(vocabulary, batch["text"])
                scores.append(
                    feature_indices.with_values(
                        self.weights[feature_indices.values] * values
                    ).sums()
                )
            probabilities = _sigmoid(np.concatenate(scores)[:, None] - self.thresholds)
            return Lists(
                probabilities.ravel(), np.arange(len(texts) + 1) * len(self.thresholds)
            ).to_arrow()

        return predict_exceedance(text)


def fit_ordinal(
    feature_indices: Lists,
    values: np.ndarray,
    grades: np.ndarray,
    num_features: int,
    penalty: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds by maximising the penalised likelihood with projected Adam.

    Example ``i`` has the features ``feature_indices[i]``. The thresholds are parameterised as the first threshold
    followed by the gaps between consecutive ones.
    """
    num_thresholds = int(grades.max())
    row_indices = feature_indices.owners
    grade_cdf = (np.cumsum(np.bincount(grades))[:-1] + 0.5) / (len(grades) + 1)
    params = np.concatenate(
        [
            np.zeros(num_features),
            np.diff(np.log(grade_cdf / (1 - grade_cdf)), prepend=0),
        ]
    )
    lower_bounds = np.concatenate(
        [np.zeros(num_features), [-np.inf], np.full(num_thresholds - 1, 1e-3)]
    )
    first_moment, second_moment = np.zeros((2, len(params)))
    for step in range(1, _TRAINING_STEPS + 1):
        scores = np.bincount(
            row_indices, params[feature_indices.values] * values, len(grades)
        )
        cutpoints = np.concatenate(
            [[-np.inf], np.cumsum(params[num_features:]), [np.inf]]
        )
        lower_cdf = _sigmoid(cutpoints[grades] - scores)
        upper_cdf = _sigmoid(cutpoints[grades + 1] - scores)
        gap_term = (
            1 / np.expm1(np.minimum(np.maximum(np.diff(cutpoints), 1e-3), 700))[grades]
        )
        cutpoint_grad = np.bincount(
            grades, lower_cdf + gap_term, num_thresholds + 2
        ) + np.bincount(grades + 1, upper_cdf - 1 - gap_term, num_thresholds + 2)
        weight_grad = (
            np.bincount(
                feature_indices.values,
                (1 - lower_cdf - upper_cdf)[row_indices] * values,
                num_features,
            )
            + penalty
        )
        gradient = np.concatenate(
            [weight_grad, np.cumsum(cutpoint_grad[num_thresholds:0:-1])[::-1]]
        )
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.9 * second_moment + 0.1 * gradient**2
        direction = first_moment / (np.sqrt(second_moment * (1 - 0.9**step)) + 1e-9)
        params = np.maximum(
            params - _LEARNING_RATE * (1 - step / _TRAINING_STEPS) * direction,
            lower_bounds,
        )
    return params[:num_features], np.cumsum(params[num_features:])


def _sample_examples(docs: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """Return a materialized ``(example, grade, text)`` sample, deduplicated by text and keeping the highest grade."""
    texts = docs.select("doc_id", sanitized_text().alias("text")).withColumn(
        "example", xxhash64("text")
    )
    doc_grades = (
        labels.where("grade >= 0")
        .groupBy("doc_id")
        .agg(F.max("grade").cast("int").alias("grade"))
    )
    example_grades = (
        texts.drop("text")
        .join(doc_grades, "doc_id")
        .groupBy("example")
        .agg(F.max("grade").alias("grade"))
    )
    sampled = materialize(example_grades.orderBy("example").limit(limit), "drawn")
    return materialize(
        texts.drop("doc_id")
        .join(broadcast(sampled), "example")
        .dropDuplicates(["example"]),
        "examples",
    )


def _count_by_class(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        doc_features, _ = _extract_features(batch["text"]).distinct_hashes()
        features, feature_indices, doc_counts = np.unique(
            doc_features.values, return_inverse=True, return_counts=True
        )
        toxic_counts = np.bincount(
            feature_indices[batch["grade"].to_numpy()[doc_features.owners] > 0],
            minlength=len(features),
        )
        yield pa.record_batch(
            {
                "feature": features.view(np.int64),
                "toxic": toxic_counts,
                "clean": doc_counts - toxic_counts,
            }
        )


def _select_features(examples: DataFrame) -> np.ndarray:
    """Return the features that occur in at least two toxic examples and have a lift of at least ``_MIN_LIFT``."""
    num_toxic, num_clean = examples.agg(
        count_if(col("grade") > 0), count_if(col("grade") == 0)
    ).first()
    lift = (col("toxic") / max(num_toxic, 1)) / ((col("clean") + 1) / (num_clean + 1))
    selected = (
        examples.mapInArrow(
            _count_by_class, "feature bigint, toxic bigint, clean bigint"
        )
        .groupBy("feature")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .where((col("toxic") > 1) & (lift >= _MIN_LIFT))
        .select("feature")
    )
    return selected.toArrow().sort_by("feature")["feature"].to_numpy().view(np.uint64)


def _build_sparse_rows(
    features: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    vocabulary = pd.Index(features)
    for batch in slice_text_batches(batches):
        feature_indices, values = _lookup_features(vocabulary, batch["text"])
        rows = batch.select(["example", "grade"]).append_column(
            "columns", feature_indices.to_arrow()
        )
        yield rows.append_column(
            "values", feature_indices.with_values(values).to_arrow()
        )


def _split_flags_into_grades(
    feature_indices: Lists,
    values: np.ndarray,
    flags: np.ndarray,
    weights: np.ndarray,
    num_grades: int,
) -> np.ndarray:
    """Bin the flagged examples into ``num_grades`` equal-sized grades by score quantile."""
    scores = feature_indices.with_values(
        weights[feature_indices.values] * values
    ).sums()
    return flags * (
        1
        + np.searchsorted(
            np.quantile(scores[flags > 0], np.arange(1, num_grades) / num_grades),
            scores,
        )
    )


def train_severity_model(
    docs: DataFrame,
    labels: DataFrame,
    settings: TrainingSettings = TrainingSettings(),
    flag_levels: int = 1,
) -> SeverityModel:
    """Train a model on the documents in ``labels`` ``(doc_id, grade)``. Grade 0 is clean; higher is more severe.

    If the labels are binary and ``flag_levels`` is above 1, the flagged documents are first split into that many
    grades by their score under a binary model. Labels with a null id, or a null or negative grade, are ignored. If a
    document has several labels, the highest is used. With no toxic examples, the model predicts clean for every text.
    """
    examples = _sample_examples(docs, labels, settings.max_examples)
    features = _select_features(examples)
    schema = "example bigint, grade int, columns array<bigint>, values array<double>"
    rows = (
        examples.mapInArrow(partial(_build_sparse_rows, features), schema)
        .toArrow()
        .sort_by("example")
    )
    grades = rows["grade"].to_numpy()
    if not grades.any():
        return SeverityModel(features[:0], np.zeros(0), np.array([np.inf]))
    feature_indices = Lists.from_arrow(rows["columns"].combine_chunks())
    values = rows["values"].combine_chunks().flatten().to_numpy()
    weights, thresholds = fit_ordinal(
        feature_indices, values, grades, len(features), settings.penalty
    )
    if grades.max() == 1 and flag_levels > 1:
        grades = _split_flags_into_grades(
            feature_indices, values, grades, weights, flag_levels
        )
        weights, thresholds = fit_ordinal(
            feature_indices, values, grades, len(features), settings.penalty
        )
    return SeverityModel(features[weights > 0], weights[weights > 0], thresholds)


def with_severity(
    docs: DataFrame, model: SeverityModel, cutoff: float = 0.5
) -> DataFrame:
    """Add ``severity`` (expected grade), ``grade`` (median grade), ``toxic_probability`` (P(grade > 0)) and ``toxic``
    (whether that probability exceeds ``cutoff``). A null or empty text is scored as having no known features.
    """
    exceedance_probs = col("severity")
    return docs.withColumn("severity", model.exceedance(sanitized_text())).withColumns(
        {
            "severity": aggregate(
                exceedance_probs, lit(0.0), lambda acc, prob: acc + prob
            ),
            "grade": F.size(F.filter(exceedance_probs, lambda prob: prob > 0.5)),
            "toxic_probability": exceedance_probs[0],
            "toxic": exceedance_probs[0] > cutoff,
        }
    )


def drop_toxic(docs: DataFrame, model: SeverityModel, cutoff: float = 0.5) -> DataFrame:
    """Filter out the rows that ``with_severity`` would flag as toxic, leaving the rest unchanged."""
    return docs.where(model.exceedance(sanitized_text())[0] <= cutoff)
