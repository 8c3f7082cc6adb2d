"""Small synthetic test corpora and plain-Python reference implementations for checking the operators."""

import random
import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, create_map, lit, raise_error, when

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row row_hash id_order start end first blob rules uses size group position total copies words ids address term "
    "example count head left right node wanted outline place"
).split()


def random_words(seed: int, num_words: int, vocabulary: int = 5000) -> list[str]:
    rng = random.Random(seed)
    return [
        f"w{rng.randrange(vocabulary)}{'é' * (i % 7 == 0)}" for i in range(num_words)
    ]


def edited(words: Sequence[str], seed: int, num_edits: int) -> list[str]:
    rng, words = random.Random(seed), list(words)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**9)}"
    return words


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return nulls, blanks, duplicate rows and ids, unusual whitespace and Unicode, and very long texts and words."""
    text = " ".join(random_words(-1, 80))
    return [
        (-1, None),
        (-2, ""),
        (-3, " \t\r\n\x0b\x0c "),
        (None, None),
        (None, text),
        (None, "no id at all"),
        (-4, text),
        (-4, text),
        (-4, "the same id with another text"),
        (-5, text.upper()),
        (-6, "one"),
        (-7, "ONE\n"),
        (-8, "Größe İstanbul ΟΔΟΣ 漢字 😀 é ́x no break em \x00nul\x1cfs\x85next"),
        (-9, "x" * 70_000 + " " + "y" * 65),
        (-(2**63), " ".join(random_words(-2, 30_000))),
        (2**63 - 1, "again " * 300),
    ]


def documents(
    spark: SparkSession,
    rows: Sequence[tuple],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    return spark.createDataFrame(rows, schema).coalesce(3)


def add_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns(
        {name: lit(name) for name in CONFLICTING_COLUMNS}
        | {"a.b": create_map(lit(1), lit(2))}
    )


def check_and_drop_conflicting_columns(df: DataFrame) -> DataFrame:
    """Check that the columns from ``add_conflicting_columns`` are unchanged, then drop them."""
    is_unchanged = array(*CONFLICTING_COLUMNS) == lit(CONFLICTING_COLUMNS)
    return df.where(
        when(is_unchanged, True).otherwise(raise_error("a column changed"))
    ).drop(*CONFLICTING_COLUMNS, "a.b")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def shingles(text: str | None, width: int = 5) -> frozenset[tuple[str, ...]]:
    words = WORD_PATTERN.findall(ascii_lower(text))
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def connected_components(
    num_nodes: int, has_edge: Callable[[int, int], bool]
) -> list[int]:
    """Label each node in ``range(num_nodes)`` with the lowest node id in its connected component."""
    roots = list(range(num_nodes))
    for node in range(num_nodes):
        merged_roots = {
            roots[neighbour] for neighbour in range(node) if has_edge(neighbour, node)
        } | {node}
        roots = [min(merged_roots) if root in merged_roots else root for root in roots]
    return roots


def cut(
    text: str | None, word_indices: set[int], min_words: int = 1
) -> tuple[str | None, list[tuple[int, int]], int]:
    """Remove runs of at least ``min_words`` consecutive words whose positions are in ``word_indices``.

    Return the remaining text, the removed character spans, and the number of words removed.
    """
    words = list(WORD_PATTERN.finditer(text or ""))
    mask = "".join("x" if index in word_indices else " " for index in range(len(words)))
    runs = [run.span() for run in re.finditer(f"x{{{min_words},}}", mask)]
    spans = [(words[first].start(), words[end - 1].end()) for first, end in runs]
    for start, end in reversed(spans):
        text = text[:start] + text[end:]
    return text, spans, sum(end - first for first, end in runs)
