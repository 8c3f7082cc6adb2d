"""Check that segmentation assigns baskets to k-means centroids only once."""

from unittest import mock

from pyspark.ml.clustering import KMeansSummary

from basketloom.operators.baskets.segments import segment_baskets
from tests.comparing import collect_sorted_rows


def test_cluster_sizes_are_computed_from_materialized_assignments(spark):
    rows = [
        (2020, basket_id, 1, [["garden hose", "office chair"][basket_id % 2]])
        for basket_id in range(40)
    ]
    baskets_df = spark.createDataFrame(
        rows, "year int, id bigint, size int, basket array<string>"
    )
    cluster_sizes_mock = mock.PropertyMock(
        side_effect=AssertionError("the baskets were assigned twice")
    )
    with mock.patch.object(KMeansSummary, "clusterSizes", cluster_sizes_mock):
        assignments = collect_sorted_rows(
            segment_baskets(baskets_df, segments=2).selectExpr("id % 2", "segment")
        )
    assert (
        len(assignments) == 40
        and len(set(assignments)) == len({segment for _, segment in assignments}) == 2
    )
