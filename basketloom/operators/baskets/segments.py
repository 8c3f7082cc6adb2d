"""Cluster baskets into broad shopping segments based on their contents."""

import logging

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, ElementwiseProduct, HashingTF
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    lit,
    log,
    lower,
    sort_array,
    split,
    struct,
    trim,
)

from basketloom.operators.baskets.building import BASKET_KEYS
from basketloom.operators.common.ranking import top_n_per_group
from basketloom.operators.common.tuning import repartition_if_small
from basketloom.sources.scratch import materialize

_logger = logging.getLogger(__name__)

_KEYWORDS_PER_SEGMENT = 5
_CENTROIDS_PER_SEGMENT = 8

# Safety limit only: k-means normally stops when its centroids converge.
_MAX_ITERATIONS = 1_000


def _merge_clusters(cluster_sums: np.ndarray, segments: int) -> np.ndarray:
    """Merge clusters agglomeratively and return the segment label of each.

    Each cluster is given as the sum of its unit vectors. The pair with the smallest cohesion loss is merged first.
    """
    dot_products = cluster_sums @ cluster_sums.T
    labels = np.arange(len(cluster_sums))
    for num_clusters in range(len(cluster_sums), segments, -1):
        membership = np.eye(num_clusters)[labels]
        gram_matrix = membership.T @ dot_products @ membership
        norms = np.sqrt(gram_matrix.diagonal())
        loss = (
            norms
            + norms[:, None]
            - np.sqrt(norms**2 + norms[:, None] ** 2 + 2 * gram_matrix)
        )
        np.fill_diagonal(loss, np.inf)
        target_label, source_label = np.unravel_index(loss.argmin(), loss.shape)
        labels = np.unique(
            np.where(labels == source_label, target_label, labels), return_inverse=True
        )[1]
    return labels


def _extract_keywords(assignments: DataFrame, num_baskets: int) -> DataFrame:
    """Return ``(segment, keywords)`` with each segment's top words, ranked by IDF-weighted basket count."""
    segment_words = assignments.select(
        "segment", explode(array_distinct("words")).alias("word")
    ).where("word != ''")
    idf = log(num_baskets / F.sum("count").over(Window.partitionBy("word")))
    weighted_words = (
        segment_words.groupBy("segment", "word")
        .count()
        .withColumn("weight", col("count") * idf)
    )
    top_words = top_n_per_group(
        weighted_words, _KEYWORDS_PER_SEGMENT, ["segment"], [desc("weight"), "word"]
    )
    keywords = sort_array(collect_list(struct("rank", "word")))["word"]
    return top_words.groupBy("segment").agg(keywords.alias("keywords"))


def segment_baskets(
    baskets: DataFrame,
    segments: int = 8,
    width: int = 4_096,
    tolerance: float = 1e-3,
    seed: int = 0,
) -> DataFrame:
    """Segment non-empty baskets with spherical k-means and return ``(year, id, segment, keywords)``.

    Each basket is a TF-IDF vector of the words in its item names, hashed into ``width`` features. Words are shared
    across products, so segments stay broad and the model size is fixed as the catalogue grows. To reduce sensitivity
    to initialization, more centroids than segments are fitted, until none moves by more than ``tolerance`` in cosine
    distance, and are then merged. Baskets whose item names are all blank share the empty string as their only word.
    """
    words = split(trim(lower(array_join("basket", " "))), " +").alias("words")
    tokenized = materialize(
        repartition_if_small(baskets.where("size > 0"), "id").select(
            *BASKET_KEYS, words
        ),
        "words",
    )
    if tokenized.isEmpty():
        return tokenized.selectExpr(*BASKET_KEYS, "0 AS segment", "words AS keywords")

    term_counts = HashingTF(
        inputCol="words", outputCol="counts", numFeatures=width
    ).transform(tokenized)
    idf_model = IDF(inputCol="counts").fit(term_counts)
    # Smooth the IDF with one extra basket so that a word found in every basket keeps some weight and no vector is zero.
    smoothed_idf = idf_model.idf.toArray() + np.log1p(1 / (idf_model.numDocs + 1))
    vectors = ElementwiseProduct(
        scalingVec=smoothed_idf, inputCol="counts", outputCol="features"
    ).transform(term_counts)
    num_centroids = _CENTROIDS_PER_SEGMENT * segments
    model = KMeans(
        k=num_centroids,
        distanceMeasure="cosine",
        maxIter=_MAX_ITERATIONS,
        tol=tolerance,
        seed=seed,
    ).fit(vectors)
    if model.summary.numIter == _MAX_ITERATIONS:
        _logger.warning(
            "The segments had not settled after %d iterations", _MAX_ITERATIONS
        )

    # Count cluster sizes here because the model summary would hash and assign every basket a second time.
    predictions = materialize(
        model.transform(vectors).select(*BASKET_KEYS, "prediction", "words"), "clusters"
    )
    cluster_sizes = dict(predictions.groupBy("prediction").count().collect())
    cluster_sums = np.array(
        [
            centroid * cluster_sizes.get(i, 0)
            for i, centroid in enumerate(model.clusterCenters())
        ]
    )
    assignments = predictions.withColumn(
        "segment",
        lit(_merge_clusters(cluster_sums, segments).tolist())[col("prediction")],
    )
    labelled = assignments.join(
        broadcast(_extract_keywords(assignments, idf_model.numDocs)), "segment", "left"
    )
    return labelled.select(
        *BASKET_KEYS, "segment", coalesce("keywords", array()).alias("keywords")
    )
