"""Error analysis, threshold tuning and classification using manually labeled basket pairs."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    desc,
    expr,
    isnotnull,
    isnull,
    row_number,
    when,
)

from basketloom.functions.parsing import parse_id
from basketloom.operators.similarity.counting import sum_by_threshold
from basketloom.operators.similarity.measures import Jaccard, jaccard_percent
from basketloom.operators.similarity.prefixes import passes_size_filter
from basketloom.sources.scratch import materialize

# Features of a scored pair. All are symmetric, so the order of the two baskets does not matter.
_FEATURES = (
    "similarity",
    "greatest(similarity - 0.2, 0)",
    "greatest(similarity - 0.4, 0)",
    "greatest(similarity - 0.6, 0)",
    "overlap / least(size1, size2)",
    "log1p(overlap)",
    "log(least(size1, size2))",
    "log(greatest(size1, size2))",
    "year1 = year2",
    "id1 = id2",
)


def with_pair_ids(reviews: DataFrame) -> DataFrame:
    """Add ``id1`` and ``id2``, parsed from manually entered receipt numbers with the same rules as purchase lines."""
    return reviews.withColumns(
        {f"id{side}": parse_id(col(f"record_id{side}")) for side in (1, 2)}
    )


def find_missed_repeats(scored_pairs: DataFrame, threshold: float) -> DataFrame:
    """Return the pairs labeled as repeats that the join would miss, each with the first ``reason`` that applies."""
    reason = (
        when(isnull("similarity"), "unknown_basket")
        .when(col("id1") == col("id2"), "same_id")
        .when(col("year1") == col("year2"), "same_year")
        .when(~passes_size_filter(Jaccard(threshold)), "sizes_differ")
        .when(col("similarity") < threshold, "items_differ")
    )
    return scored_pairs.withColumn("reason", reason).where(
        "is_repeat = 1 AND reason IS NOT NULL"
    )


def tune_threshold(scored_pairs: DataFrame, percents: Sequence[int]) -> DataFrame:
    """Compute true positives, false positives, false negatives and F1 against ``is_repeat`` for each threshold.

    The threshold with the highest F1 is flagged as ``best``, with ties going to the higher threshold.
    """
    labeled_pairs = scored_pairs.where("is_repeat IN (0, 1) AND overlap IS NOT NULL")
    # A pair is predicted positive at thresholds up to its own level; a repeat counts toward ``repeats`` at all of them.
    counts = labeled_pairs.withColumn("level", jaccard_percent()).selectExpr(
        "stack(2, level, is_repeat, 1 - is_repeat, 0, 100L, 0, 0, is_repeat) AS (level, tp, fp, repeats)"
    )
    metrics = sum_by_threshold(counts, percents).selectExpr(
        "percent",
        "tp",
        "fp",
        "repeats - tp AS fn",
        "if(tp = 0, 0D, 2 * tp / (tp + fp + repeats)) AS f1",
    )
    return metrics.withColumn(
        "best", row_number().over(Window.orderBy(desc("f1"), desc("percent"))) == 1
    )


def repeat_classifier(scored_pairs: DataFrame, trainable: Column) -> DataFrame:
    """Fit a logistic regression on the labeled ``trainable`` pairs and return all other pairs with a ``probability``.

    Pairs that reference a missing basket are dropped. If the training data does not contain both classes, the
    similarity is used as the probability.
    """
    is_training = (trainable & col("is_repeat").isin(0, 1)).eqNullSafe(True)
    pairs = materialize(
        scored_pairs.where(isnotnull("overlap")).withColumn("trains", is_training),
        "pairs",
    )
    features = array_to_vector(
        array(*(expr(feature).cast("double") for feature in _FEATURES))
    )
    training_pairs, inference_pairs = (
        pairs.where(condition).withColumn("features", features)
        for condition in ("trains", "NOT trains")
    )
    num_classes, num_examples = training_pairs.agg(
        count_distinct("is_repeat"), count("*")
    ).first()
    if num_classes < 2:
        return inference_pairs.select(
            *scored_pairs.columns, col("similarity").alias("probability")
        )
    model = LogisticRegression(
        labelCol="is_repeat", regParam=1 / num_examples, maxIter=30, tol=1e-4
    ).fit(training_pairs)
    return model.transform(inference_pairs).select(
        *scored_pairs.columns, vector_to_array("probability")[1].alias("probability")
    )
