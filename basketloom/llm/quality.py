"""Quality filtering backed by a ledger table, so policy changes do not require rereading the texts.

The ledger has one narrow row per document with its metrics and a bitmask of failed rules. Applying a policy or
measuring the impact of each rule then needs only bitwise operations on that table. Everything runs in the JVM.
"""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_count,
    bit_get,
    bit_or,
    col,
    concat_ws,
    count,
    expr,
    flatten,
    get,
    greatest,
    inline,
    length,
    lit,
    regexp_replace,
    sequence,
    shiftleft,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zeroifnull,
)

from basketloom.llm.documents import ROW_KEY, row_key, sanitized_text, split_words
from basketloom.sources.scratch import write_table


@dataclass(frozen=True)
class QualityRule:
    """A rule with an SQL predicate ``fails`` over the metrics. Stored ledgers depend on ``bit``, so never reuse one."""

    name: str
    bit: int
    fails: str


RULES = (
    QualityRule("too_short", 0, "n_words < 50"),
    QualityRule("repeated_phrases", 1, "100 * n_repeat_words > 50 * n_words"),
    QualityRule("many_symbols", 2, "100 * n_symbols > 10 * n_words"),
    QualityRule("repeated_lines", 3, "100 * n_dup_lines > 50 * n_lines"),
    QualityRule(
        "odd_word_length", 4, "word_chars NOT BETWEEN 2 * n_words AND 20 * n_words"
    ),
    QualityRule("few_letters", 5, "100 * n_letters < 50 * word_chars"),
    QualityRule("shouting", 6, "100 * n_capitals > 50 * n_letters"),
)


@dataclass(frozen=True)
class QualityPolicy:
    """Rejects a document that fails any ``hard`` rule or more than ``tolerated`` of the ``soft`` rules."""

    version: int
    hard: Sequence[str]
    soft: Sequence[str] = ()
    tolerated: int = 0
    rules: Sequence[QualityRule] = RULES

    def _among(self, failed: Column, rule_names: Sequence[str]) -> Column:
        bit_by_name = {rule.name: rule.bit for rule in self.rules}
        return failed.bitwiseAND(
            sum(1 << bit_by_name[name] for name in set(rule_names))
        )

    def keeps(self, failed: Column) -> Column:
        return (self._among(failed, self.hard) == 0) & (
            bit_count(self._among(failed, self.soft)) <= self.tolerated
        )


BASE_POLICY = QualityPolicy(1, hard=("too_short", "repeated_phrases"))
CURRENT_POLICY = QualityPolicy(
    2,
    hard=(*BASE_POLICY.hard, "many_symbols", "shouting"),
    soft=("repeated_lines", "odd_word_length", "few_letters"),
    tolerated=1,
)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` references it for every array element."""
    return transform(array(value), func)[0]


def _count_repeated_words(windows: Column) -> Column:
    """Count the words covered by duplicate trigrams, given a sorted array of ``(phrase, start)`` windows."""

    def is_duplicate(window: Column, index: Column) -> Column:
        return window["phrase"].isin(
            get(windows, index - 1)["phrase"], get(windows, index + 1)["phrase"]
        )

    covered = transform(
        F.filter(windows, is_duplicate), lambda w: sequence(w["start"], w["start"] + 2)
    )
    return size(array_distinct(flatten(covered)))


def _compute_word_metrics(words: Column) -> Column:
    def build_trigram(word: Column, start: Column) -> Column:
        phrase = concat_ws(" ", word, words[start + 1], words[start + 2])
        return struct(phrase.alias("phrase"), start.alias("start"))

    windows = sort_array(
        transform(F.slice(words, 1, greatest(size(words) - 2, lit(0))), build_trigram)
    )
    return struct(
        size(words).cast("bigint").alias("n_words"),
        length(concat_ws("", words)).cast("bigint").alias("word_chars"),
        _evaluate_once(windows, _count_repeated_words)
        .cast("bigint")
        .alias("n_repeat_words"),
    )


def _compute_line_metrics(lines: Column) -> Column:
    return struct(
        size(lines).cast("bigint").alias("n_lines"),
        (size(lines) - size(array_distinct(lines))).cast("bigint").alias("n_dup_lines"),
    )


def _count_characters(text: Column, char_class: str) -> Column:
    return (length(text) - length(regexp_replace(text, f"{char_class}+", ""))).cast(
        "bigint"
    )


def measure(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, the row key and the quality metrics for every row. All metrics are 0 for null or empty text.

    The metrics are ``n_words``; ``word_chars`` (code points in words); ``n_repeat_words`` (words in any trigram that
    occurs more than once in the text); ``n_lines`` (non-blank lines); ``n_dup_lines`` (non-blank lines that duplicate
    an earlier line); ``n_symbols`` (the characters ``#*$%&|<>``); ``n_letters``; and ``n_capitals``.
    """
    text = col("text")
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))
    char_metrics = struct(
        _count_characters(text, "[#*$%&|<>]").alias("n_symbols"),
        _count_characters(text, r"\p{L}").alias("n_letters"),
        _count_characters(text, r"\p{Lu}").alias("n_capitals"),
    )
    metrics = struct(
        _evaluate_once(split_words(text), _compute_word_metrics).alias("words"),
        _evaluate_once(lines, _compute_line_metrics).alias("lines"),
        char_metrics.alias("characters"),
    )
    # The inline generator turns the metrics into plain columns, so Spark does not recompute them for each rule.
    return (
        docs.select("doc_id", *row_key(), sanitized_text().alias("text"))
        .select("doc_id", *ROW_KEY, inline(array(metrics)))
        .select("doc_id", *ROW_KEY, "words.*", "lines.*", "characters.*")
    )


def write_ledger(
    docs: DataFrame, path: str, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Write and return ``measure(docs)`` with a ``failed_rules`` bitmask that has a bit set for each failed rule."""
    bits = [rule.bit for rule in rules]
    if len(set(bits)) < len(bits) or not all(0 <= bit < 63 for bit in bits):
        raise ValueError("Each rule needs a bit of its own, from 0 to 62")
    flags = (shiftleft(expr(rule.fails).cast("bigint"), rule.bit) for rule in rules)
    failed = reduce(operator.add, flags, lit(0).cast("bigint"))
    return write_table(measure(docs).withColumn("failed_rules", failed), path)


def apply_policy(
    ledger: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Add the ``kept`` flag and the ``policy_version`` that produced it."""
    return ledger.withColumns(
        {
            "kept": policy.keeps(col("failed_rules")),
            "policy_version": lit(policy.version),
        }
    )


def filter_by_policy(
    docs: DataFrame, ledger: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Return the rows of ``docs`` that are in the ledger and pass the policy, unchanged."""
    kept_keys = (
        ledger.where(policy.keeps(col("failed_rules"))).select(*ROW_KEY).distinct()
    )
    return (
        docs.select(*row_key(), struct("*").alias("row"))
        .join(kept_keys, ROW_KEY, "left_semi")
        .select("row.*")
    )


def compute_rule_ablations(
    ledger: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Return one row per rule with its failing document count and the documents and words regained by disabling it.

    ``fails_with`` is the bitmask of all rules failed by any document that fails it. An empty ledger yields zeros.
    """
    failed = col("failed_rules")
    counts_by_mask = ledger.groupBy(failed).agg(
        count("*").alias("documents"), F.sum("n_words").alias("words")
    )

    def summarize_rule(rule: QualityRule) -> Column:
        fails_rule = bit_get(failed, lit(rule.bit)) == 1
        is_regained = policy.keeps(failed.bitwiseAND(~(1 << rule.bit))) & ~policy.keeps(
            failed
        )
        return struct(
            lit(rule.name).alias("rule"),
            zeroifnull(F.sum(when(fails_rule, col("documents")))).alias(
                "failing_documents"
            ),
            zeroifnull(F.sum(when(is_regained, col("documents")))).alias(
                "regained_documents"
            ),
            zeroifnull(F.sum(when(is_regained, col("words")))).alias("regained_words"),
            zeroifnull(bit_or(when(fails_rule, failed))).alias("fails_with"),
        )

    return counts_by_mask.agg(
        array(*map(summarize_rule, policy.rules)).alias("rules")
    ).select(inline("rules"))
