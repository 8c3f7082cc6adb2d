import random

import pytest

from basketloom.llm.suffix_dedup import remove_repeated_passages
from tests.comparing import assert_rows_equal, collect_sorted_rows
from tests.llm.corpora import (
    WORD_PATTERN,
    cut,
    documents,
    edge_case_rows,
    random_words,
    add_conflicting_columns,
    check_and_drop_conflicting_columns,
)


def brute_force_substring_dedup(rows: list[tuple], min_words: int) -> list[tuple]:
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        words = WORD_PATTERN.findall(text or "")
        duplicate_positions = set()
        for start in range(len(words) - min_words + 1):
            window = tuple(words[start : start + min_words])
            if window in seen:
                duplicate_positions.update(range(start, start + min_words))
            seen.add(window)
        results[doc_id, text] = doc_id, *cut(text, duplicate_positions)
    return [results[row] for row in rows]


def make_overlapping_docs(min_words: int) -> list[tuple]:
    """Build rows with overlapping excerpts of one passage, sized around `min_words`, and many rows sharing a second passage."""
    rng = random.Random(min_words)
    source = random_words(1, 5 * min_words)
    rows = []
    for doc_id in range(240):
        start = rng.randrange(3 * min_words)
        length = rng.randrange(min_words - 2, 2 * min_words)
        passage = (
            source[start : start + length]
            if doc_id % 3 == 0
            else random_words(2, min_words + 3)
        )
        words = (
            random_words(1000 + doc_id, rng.randrange(30))
            + passage
            + random_words(2000 + doc_id, rng.randrange(30))
        )
        rows.append(
            (
                doc_id,
                "".join(word + rng.choice([" ", " ", "\n", "\t "]) for word in words),
            )
        )
    return rows


def test_removes_exactly_the_duplicate_windows_across_slices(spark, split_finely):
    rows = make_overlapping_docs(50) + edge_case_rows()
    result = remove_repeated_passages(add_conflicting_columns(documents(spark, rows)))
    assert_rows_equal(
        check_and_drop_conflicting_columns(result),
        brute_force_substring_dedup(rows, 50),
    )


@pytest.mark.parametrize("min_words", [2, 9])
def test_short_windows_with_two_word_vocabulary(spark, min_words):
    rows = make_overlapping_docs(min_words) + [
        (500 + seed, " ".join(random_words(seed, 60, vocabulary=2)))
        for seed in range(12)
    ]
    assert_rows_equal(
        remove_repeated_passages(documents(spark, rows), min_words),
        brute_force_substring_dedup(rows, min_words),
    )


def test_empty_table(no_documents):
    assert collect_sorted_rows(remove_repeated_passages(no_documents)) == []
