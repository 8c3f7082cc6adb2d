"""Tests for counting item co-occurrences across baskets."""

import itertools
import random
import re
from collections import Counter
from unittest import mock

from basketloom.operators.similarity import items
from basketloom.operators.similarity.sets import collect_sets
from tests.comparing import assert_rows_equal


def test_partition_count_scales_with_pair_count(spark, configure):
    configure({"spark.basketloom.taskPairs": 500})
    rng = random.Random(0)
    baskets = [sorted(rng.sample(range(40), 10)) for _ in range(200)]
    lines = [
        (2020, basket_id, item)
        for basket_id, basket in enumerate(baskets)
        for item in basket
    ]
    collection = collect_sets(
        spark.createDataFrame(lines, "year int, id bigint, item int")
    )
    with mock.patch.object(
        items, "materialize", wraps=items.materialize
    ) as materialize_spy:
        result_df = items.similar_items(collection, 0.15, 3)

    freq = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in itertools.combinations(basket, 2)
    )
    scored_pairs = [
        (a, b, freq[a], freq[b], count, count / (freq[a] + freq[b] - count))
        for (a, b), count in pair_counts.items()
    ]
    assert_rows_equal(
        result_df, [row for row in scored_pairs if row[4] >= 3 and row[5] >= 0.15]
    )
    plan = (
        materialize_spy.call_args.args[0]
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    partition_counts = re.findall(
        r"hashpartitioning\(node#\d+L, (\d+)\), REPARTITION_BY_NUM", plan
    )
    assert partition_counts and pair_counts.total() / int(partition_counts[0]) <= 500
