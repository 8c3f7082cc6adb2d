import random
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from basketloom.llm.arrays import Lists, mix64, sizes_to_offsets
from basketloom.llm.collisions import pack_signatures
from basketloom.llm.jaccard_join import PartEnum, drop_near_duplicates, jaccard_join
from tests.comparing import assert_rows_equal, collect_sorted_rows
from tests.llm.corpora import (
    connected_components,
    documents,
    edited,
    edge_case_rows,
    random_words,
    shingles,
    add_conflicting_columns,
    check_and_drop_conflicting_columns,
)


def brute_force_join(rows: list[tuple], threshold: Fraction) -> list[tuple]:
    shingle_sets = [shingles(text) for _, text in rows]

    def is_similar(left: int, right: int) -> bool:
        overlap = len(shingle_sets[left] & shingle_sets[right])
        return (
            left != right
            and overlap > 0
            and overlap
            >= threshold
            * (len(shingle_sets[left]) + len(shingle_sets[right]) - overlap)
        )

    roots = connected_components(len(rows), is_similar)
    id_root_pairs = [
        (doc_id, root) for (doc_id, _), root in zip(rows, roots) if doc_id is not None
    ]
    return [
        (
            doc_id,
            len(shingle_sets[index]),
            min(
                (other_id for other_id, root in id_root_pairs if root == roots[index]),
                default=None,
            ),
            sum(is_similar(index, other_index) for other_index in range(len(rows))),
        )
        for index, (doc_id, _) in enumerate(rows)
    ]


def families() -> list[tuple]:
    """Build rows with near-duplicates around the threshold, sliding windows, growing prefixes and shared boilerplate."""
    base = random_words(1, 120)
    chain = random_words(2, 400)
    boilerplate = random_words(3, 60)
    texts = [base, *(edited(base, seed, seed % 4) for seed in range(90))]
    texts += [chain[start : start + 100] for start in range(0, 300, 10)]
    texts += [random_words(4, length) for length in range(1, 45)]
    texts += [boilerplate + random_words(100 + seed, seed) for seed in range(40)]
    random.Random(0).shuffle(texts)
    return [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)]


@settings(max_examples=300, deadline=None)
@given(
    threshold=st.sampled_from(
        [Fraction(4, 5), Fraction(1, 2), Fraction(19, 20), Fraction(1)]
    ),
    shape=st.sampled_from([(3, 1), (4, 2), (1, 0)]),
    shared=st.integers(1, 400),
    lean=st.floats(0, 1),
    seed=st.integers(1, 2**40),
)
def test_signature_overlap_exceeds_spare_count_at_threshold(
    threshold, shape, shared, lean, seed
):
    union_size = int(shared / threshold)
    left_only_size = round(lean * (union_size - shared))
    values = mix64(np.arange(seed, seed + union_size, dtype=np.uint64))
    sets = [values[: left_only_size + shared], values[left_only_size:]]
    signatures = PartEnum(threshold, *shape).sign(
        Lists(np.concatenate(sets), sizes_to_offsets(list(map(len, sets))))
    )
    entries = list(
        zip(
            map(set, np.split(signatures.lists.values, signatures.lists.offsets[1:-1])),
            signatures.spare,
        )
    )
    left, right = (
        [
            entry
            for entry, set_index in zip(entries, signatures.sets)
            if set_index == side
        ]
        for side in (0, 1)
    )
    assert any(
        len(left_sigs & right_sigs) > max(left_spare, right_spare)
        for left_sigs, left_spare in left
        for right_sigs, right_spare in right
    )


def test_skewed_signature_is_distributed_across_slots():
    owners = mix64(np.arange(1, 6001, dtype=np.uint64)).view(np.int64)
    (packs,) = pack_signatures([(np.full(6000, 7, np.uint64), owners)], slots=50)
    sizes = [
        len(pack["owners"]) + len(pack["shared_owners"]) for pack in packs.to_pylist()
    ]
    assert sum(sizes) == 6000 and max(sizes) < 200


def test_join_matches_brute_force_on_clusters_and_edge_cases(spark, split_finely):
    rows = families() + edge_case_rows()
    assert_rows_equal(
        jaccard_join(add_conflicting_columns(documents(spark, rows))),
        brute_force_join(rows, Fraction(4, 5)),
    )


def test_join_with_custom_threshold(spark):
    assert_rows_equal(
        jaccard_join(documents(spark, families()), 0.55),
        brute_force_join(families(), Fraction(11, 20)),
    )


def test_deduplication_keeps_one_document_per_component(spark):
    rows = families()
    representatives = [
        rows[doc_id]
        for doc_id, _, component, _ in brute_force_join(rows, Fraction(4, 5))
        if doc_id == component
    ]
    unmatched_rows = [(-1, None), (-2, ""), (-3, " "), (None, "alone without an id")]
    docs = add_conflicting_columns(
        documents(spark, [*rows, *rows[:20], (None, rows[0][1]), *unmatched_rows])
    )
    assert_rows_equal(
        check_and_drop_conflicting_columns(drop_near_duplicates(docs)),
        representatives + unmatched_rows,
    )


def test_empty_table_and_invalid_threshold(no_documents):
    assert collect_sorted_rows(jaccard_join(no_documents)) == []
    with pytest.raises(ValueError):
        jaccard_join(no_documents, 0)
