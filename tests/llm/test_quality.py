from collections import Counter

from basketloom.llm import quality
from tests.comparing import assert_rows_equal, collect_sorted_rows
from tests.llm.corpora import (
    WORD_PATTERN,
    documents,
    edge_case_rows,
    random_words,
    add_conflicting_columns,
    check_and_drop_conflicting_columns,
)

METRIC_COLUMNS = "n_words word_chars n_repeat_words n_lines n_dup_lines n_symbols n_letters n_capitals".split()


def measured(text: str) -> tuple:
    words = WORD_PATTERN.findall(text)
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    return (
        len(words),
        sum(map(len, words)),
        len(repeated_positions),
        len(lines),
        len(lines) - len(set(lines)),
        sum(character in "#*$%&|<>" for character in text),
        sum(map(str.isalpha, text)),
        sum(map(str.isupper, text)),
    )


def test_metrics_match_reference_without_python_udfs(spark):
    texts = [
        "a b c x a b c",
        "a a a a",
        "a b",
        "x\n \nx\nx \n \nx",
        "<#>|😀 &&",
        " ".join(random_words(1, 500, vocabulary=6)),
    ]
    rows = list(enumerate(texts)) + edge_case_rows()
    result = quality.measure(add_conflicting_columns(documents(spark, rows)))
    assert_rows_equal(
        result.select("doc_id", *METRIC_COLUMNS),
        [(doc_id, *measured(text or "")) for doc_id, text in rows],
    )
    assert "Python" not in result._jdf.queryExecution().executedPlan().toString()


def test_policies_and_ablations_read_only_the_ledger(spark, tmp_path):
    words = [f"word{'abcdefghij'[i % 10]}{'abcdefghij'[i // 10]}" for i in range(60)]
    valid_text = " ".join(words)
    rows = [
        (1, valid_text),
        (1, valid_text),
        (2, valid_text.upper()),
        (3, " | ".join(words)),
        (4, "TOO SHORT"),
        (5, None),
    ]
    docs = add_conflicting_columns(documents(spark, rows))
    quality.write_ledger(docs, str(tmp_path / "ledger"))
    ledger = spark.read.parquet(str(tmp_path / "ledger"))

    def get_passing_ids(policy: quality.QualityPolicy) -> list[int]:
        return [
            row[0]
            for row in collect_sorted_rows(
                quality.apply_policy(ledger, policy).where("kept")
            )
        ]

    assert get_passing_ids(quality.BASE_POLICY) == [1, 1, 2, 3]
    assert get_passing_ids(quality.CURRENT_POLICY) == [1, 1]
    assert get_passing_ids(
        quality.QualityPolicy(3, hard=(), soft=("too_short", "shouting"), tolerated=1)
    ) == [1, 1, 2, 3, 5]
    assert_rows_equal(
        check_and_drop_conflicting_columns(quality.filter_by_policy(docs, ledger)),
        rows[:2],
    )
    assert_rows_equal(
        quality.compute_rule_ablations(ledger).where("failing_documents > 0"),
        [
            ("too_short", 2, 1, 0, 0b1000001),
            ("many_symbols", 1, 1, 119, 0b100),
            ("shouting", 2, 1, 60, 0b1000001),
        ],
    )


def test_empty_table(tmp_path, no_documents):
    ledger = quality.write_ledger(no_documents, str(tmp_path / "ledger"))
    assert collect_sorted_rows(quality.apply_policy(ledger)) == []
    assert_rows_equal(
        quality.compute_rule_ablations(ledger),
        [(rule.name, 0, 0, 0, 0) for rule in quality.RULES],
    )
