"""Empty-input tests for queries that have no reference SQL or return a fixed number of rows."""

import pytest

from basketloom.plans import (
    estimates,
    families,
    inference,
    items,
    joins,
    judged_pairs,
    pruning,
    training,
    upkeep,
)
from tests.comparing import collect_sorted_rows
from tests.made_up import write_tables

EXPECTED_ROWS = {
    estimates.approx_similarity_join: 0,
    estimates.approx_frequent_items: 0,
    estimates.approx_year_overlap: 0,
    estimates.estimate_pair_count: 6,
    families.basket_segments: 0,
    families.dense_basket_clusters: 0,
    families.reorder_chains: 0,
    families.representative_baskets: 0,
    inference.pad_and_mask_batches: 0,
    items.complete_baskets: 0,
    items.frequent_itemsets: 0,
    joins.write_pairs: 0,
    judged_pairs.repeat_classifier: 0,
    judged_pairs.tune_threshold: 20,
    pruning.pruning_funnel: 3,
    pruning.threshold_sweep: 19,
    training.collate_examples: 0,
    training.resume_shard_export: 0,
    upkeep.incremental_similarity_join: 0,
    upkeep.resume_year_backfill: 0,
}


@pytest.mark.parametrize("query", EXPECTED_ROWS, ids=lambda query: query.__name__)
def test_query_handles_empty_tables(spark, tmp_path, query):
    rows = collect_sorted_rows(query(spark, write_tables(tmp_path)))
    assert len(rows) == EXPECTED_ROWS[query]
    assert all(row[1] == 0 and None not in row for row in rows)
