import math
import random

from pyspark.sql.functions import lit, xxhash64

from basketloom.llm.fingerprints import (
    build_lexicon,
    fingerprint_similarity,
    with_fingerprint,
)
from tests.comparing import assert_rows_equal, collect_sorted_rows
from tests.llm.corpora import (
    documents,
    edited,
    edge_case_rows,
    random_words,
    add_conflicting_columns,
    check_and_drop_conflicting_columns,
)


def test_lexicon_contains_only_terms_within_idf_range(spark):
    docs = documents(
        spark,
        [
            (1, "All, two; one"),
            (2, "all TWO two three"),
            (3, "all three"),
            (4, "all three"),
        ],
    )
    expected = spark.createDataFrame([("two", 2), ("three", 3)]).select(
        xxhash64("_1"), "_2"
    )
    assert_rows_equal(
        build_lexicon(docs, math.log(1.2), math.log(2.5)), collect_sorted_rows(expected)
    )


def test_fingerprints_ignore_word_order_and_terms_outside_idf_range(spark):
    base = random_words(0, 300, vocabulary=2000)
    variants = [
        base,
        random.Random(0).sample(base, len(base)) + ["everywhere", "onlyhere"],
        base[:200] + random_words(1000, 100, vocabulary=2000),
        random_words(1001, 300, vocabulary=2000),
    ]
    others = [
        random_words(seed, 150, vocabulary=2000) + ["everywhere"]
        for seed in range(1, 200)
    ]
    docs = documents(
        spark,
        [(doc_id, " ".join(words)) for doc_id, words in enumerate(variants + others)],
    )
    fingerprints = [
        row[2]
        for row in collect_sorted_rows(
            with_fingerprint(docs, build_lexicon(docs, math.log(2), math.log(40)))
        )[:4]
    ]
    scores = [
        fingerprint_similarity(lit(fingerprints[0]), lit(other))
        for other in fingerprints
    ]
    identical, shuffled, partial_overlap, unrelated = (
        spark.range(1).select(scores).first()
    )
    assert identical == shuffled == 1 > partial_overlap > unrelated


def similarity_to_first(spark, texts: list[str], lexicon) -> list[float]:
    rows = sorted(
        collect_sorted_rows(
            with_fingerprint(documents(spark, list(enumerate(texts))), lexicon)
        )
    )
    return list(
        spark.range(1)
        .select(
            [fingerprint_similarity(lit(rows[0][2]), lit(row[2])) for row in rows[1:]]
        )
        .first()
    )


def test_near_duplicates_stay_similar_when_they_make_up_a_third_of_the_corpus(spark):
    base = random_words(0, 150) + ["everywhere"]
    other = random_words(1, 150) + ["everywhere"]
    near_duplicates = [edited(base, seed, 1 + seed % 3) for seed in range(150)]
    others = [random_words(seed, 150) + ["everywhere"] for seed in range(1, 301)]
    lexicon = build_lexicon(
        documents(spark, list(enumerate(map(" ".join, near_duplicates + others))))
    )
    texts = [
        *map(
            " ".join,
            [base, base[:-1], near_duplicates[0], base[:100] + other[:50], other],
        ),
        "\n ".join(base).upper(),
    ]
    without_common_term, near_duplicate, partial_overlap, unrelated, reformatted = (
        similarity_to_first(spark, texts, lexicon)
    )
    assert (
        without_common_term
        == reformatted
        == 1
        > near_duplicate
        > 0.7
        > partial_overlap
        > 0.05
        > unrelated
    )


def test_out_of_lexicon_texts_fall_back_to_all_terms(spark, no_documents):
    base = random_words(0, 150)
    texts = [
        *map(" ".join, [base, edited(base, 0, 1), random_words(1, 150)]),
        "\n ".join(base).upper(),
    ]
    near_duplicate, unrelated, reformatted = similarity_to_first(
        spark, texts, build_lexicon(no_documents)
    )
    assert reformatted == 1 > near_duplicate > 0.7 and unrelated < 0.05


def test_edge_case_fingerprints_match_only_when_normalized_texts_match(
    spark, split_finely
):
    docs = add_conflicting_columns(documents(spark, edge_case_rows()))
    rows = collect_sorted_rows(
        check_and_drop_conflicting_columns(with_fingerprint(docs, build_lexicon(docs)))
    )
    pairs = {(text or "", fingerprint) for _, text, fingerprint in rows}
    assert len(rows) == len(edge_case_rows())
    assert len(pairs) == len({text for text, _ in pairs})
    pairs = {(text.lower().strip() or text, fingerprint) for text, fingerprint in pairs}
    assert (
        len(pairs)
        == len({text for text, _ in pairs})
        == len({fingerprint for _, fingerprint in pairs})
    )


def test_empty_table(no_documents):
    assert (
        collect_sorted_rows(with_fingerprint(no_documents, build_lexicon(no_documents)))
        == []
    )


def test_only_out_of_lexicon_texts_are_reshuffled(spark, split_finely, gathered_rows):
    texts = [" ".join(random_words(seed, 150)) for seed in range(60)] + [
        "short",
        "short",
        "two words",
    ]
    docs = documents(spark, list(enumerate(texts)))
    rows = collect_sorted_rows(with_fingerprint(docs, build_lexicon(docs)))
    assert len(rows) == 63 and len({row[2] for row in rows}) == 62
    assert gathered_rows == [3]
