from fractions import Fraction

import numpy as np
import pytest

from basketloom.llm.arrays import Lists, mix64
from basketloom.llm.paragraph_dedup import MinHashBands, remove_repeated_paragraphs
from tests.comparing import assert_rows_equal, collect_sorted_rows
from tests.llm.corpora import (
    WORD_PATTERN,
    connected_components,
    cut,
    documents,
    edited,
    edge_case_rows,
    random_words,
    shingles,
    add_conflicting_columns,
    check_and_drop_conflicting_columns,
)


def brute_force_paragraph_dedup(rows: list[tuple], min_words: int) -> list[tuple]:
    paragraphs = []
    duplicate_positions = {row: set() for row in rows}
    for row in sorted(
        duplicate_positions, key=lambda row: (row[0] is None, row[0] or 0)
    ):
        start = 0
        for line in (row[1] or "").split("\n"):
            if word_count := len(WORD_PATTERN.findall(line)):
                paragraphs.append(
                    (row, range(start, start + word_count), shingles(line))
                )
                start += word_count

    def is_similar(left: int, right: int) -> bool:
        shingle_sets = paragraphs[left][2], paragraphs[right][2]
        return 9 * len(shingle_sets[0] & shingle_sets[1]) >= 4 * (
            len(shingle_sets[0]) + len(shingle_sets[1])
        )

    for index, ((row, positions, _), root) in enumerate(
        zip(paragraphs, connected_components(len(paragraphs), is_similar))
    ):
        duplicate_positions[row].update(positions if root != index else ())
    fully_duplicated = {
        row
        for row in rows
        if len(duplicate_positions[row]) == len(WORD_PATTERN.findall(row[1] or ""))
    }
    return [
        (
            row[0],
            *cut(
                row[1],
                duplicate_positions[row],
                1 if row in fully_duplicated else min_words,
            ),
        )
        for row in rows
    ]


def lines(*paragraphs: list[str]) -> str:
    return "\n".join(map(" ".join, paragraphs))


def test_tuned_bands_meet_target_recall_at_threshold():
    lsh = MinHashBands.tuned(Fraction(4, 5), 0.995)
    num_pairs = 4000
    values = mix64(np.arange(1, 50 * num_pairs + 1, dtype=np.uint64)).reshape(
        num_pairs, 50
    )
    left, right = (
        lsh.sign(
            Lists(side.ravel(), np.arange(num_pairs + 1) * 45)
        ).lists.values.reshape(num_pairs, -1)
        for side in (values[:, :45], values[:, 5:])
    )
    assert (
        lsh.recall_at(0.8)
        >= 0.995
        > MinHashBands(lsh.threshold, lsh.bands - 1, lsh.rows).recall_at(0.8)
    )
    assert (left == right).any(axis=1).mean() >= 0.99


def test_matches_brute_force_paragraph_dedup(spark, split_finely):
    notice = random_words(1, 90)
    footer = random_words(2, 8)
    rows = [
        (
            seed,
            lines(
                random_words(100 + seed, 20),
                [],
                edited(notice, seed, seed % 4),
                random_words(200 + seed % 30, 9),
                footer,
            ),
        )
        for seed in range(80)
    ] + edge_case_rows()
    result = remove_repeated_paragraphs(
        add_conflicting_columns(documents(spark, rows)),
        recall=0.999999,
        pasted_words=None,
    )
    assert_rows_equal(
        check_and_drop_conflicting_columns(result),
        brute_force_paragraph_dedup(rows, 32),
    )


def test_removes_copied_passages_and_keeps_short_boilerplate(spark):
    passage = random_words(1, 51)
    footer = random_words(2, 14)
    rows = [
        (
            seed,
            lines(
                random_words(100 + seed, seed) + passage + random_words(200 + seed, 40),
                footer,
            ),
        )
        for seed in range(40)
    ]
    rows += [(seed, lines(random_words(seed, 200), footer)) for seed in range(500, 520)]
    removed_counts = {
        doc_id: word_count
        for doc_id, _, _, word_count in collect_sorted_rows(
            remove_repeated_paragraphs(documents(spark, rows))
        )
    }
    assert all(32 <= removed_counts.pop(doc_id) <= 51 for doc_id in range(1, 40))
    assert not any(removed_counts.values())


def test_removes_entire_copied_passages_regardless_of_line_breaks(spark):
    passage = random_words(1, 137)
    excerpts = [
        lines(passage[:25], passage[25:51]),
        lines(passage[40:51], passage[51:81], passage[81:92]),
        lines(passage[70:95], passage[95:120]).replace("w", "W"),
        lines(*(passage[start : start + 20] for start in range(0, 137, 20))),
        lines(passage),
    ]
    too_short = lines(passage[:25], passage[25:49])
    rows = [
        (
            seed,
            " ".join(
                [*random_words(100 + seed, 40), excerpt, *random_words(200 + seed, 40)]
            ),
        )
        for seed, excerpt in enumerate(
            [lines(passage[:60], passage[60:]), *excerpts, too_short]
        )
    ]
    removed_lengths = [0, 51, 52, 50, 137, 137, 0]
    expected = [
        (seed, *cut(text, set(range(40, 40 + removed_lengths[seed]))))
        for seed, text in rows
    ]
    assert_rows_equal(remove_repeated_paragraphs(documents(spark, rows)), expected)


def test_removes_text_of_short_duplicate_documents(spark):
    short_text = lines(random_words(1, 20), random_words(2, 9))
    rows = [
        (1, short_text),
        (2, short_text),
        (3, f"{short_text}\nand more"),
        (4, "one"),
        (5, "one\n"),
    ]
    result = remove_repeated_paragraphs(documents(spark, rows)).drop("removed_spans")
    assert_rows_equal(
        result, [(*rows[0], 0), (2, "", 29), (*rows[2], 0), (*rows[3], 0), (5, "\n", 1)]
    )


def test_empty_table_and_invalid_recall(no_documents):
    assert collect_sorted_rows(remove_repeated_paragraphs(no_documents)) == []
    with pytest.raises(ValueError):
        remove_repeated_paragraphs(no_documents, recall=1)
