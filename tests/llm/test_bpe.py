import os
import random

import pytest

from basketloom.llm import bpe
from basketloom.llm.queries import load_standard_tokenizer
from tests.comparing import assert_rows_equal, collect_sorted_rows
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    add_conflicting_columns,
    check_and_drop_conflicting_columns,
)

FRAGMENTS = [
    *" \t\n\r\x0b\x0c\x1c\x85  ​̸́.,'İΣß漢😀12",
    *(
        "'s",
        "'LL",
        "the",
        "The",
        "e",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "</w>",
        "ᄀ",
        "ᅡ",
    ),
]


@pytest.fixture(scope="module")
def tokenizer() -> bpe.WordTokenizer:
    return load_standard_tokenizer()


@pytest.mark.parametrize("crowded", [False, True])
def test_encode_matches_full_text_tokenization(spark, request, tokenizer, crowded):
    if crowded:
        request.getfixturevalue("split_finely")
    rng = random.Random(0)
    reference_tokenizer = tokenizer.load()
    rows = [
        (doc_id, "".join(rng.choices(FRAGMENTS, k=doc_id % 60)))
        for doc_id in range(400)
    ] + edge_case_rows()
    expected = [
        (doc_id, reference_tokenizer.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text in rows
    ]
    assert_rows_equal(
        bpe.encode(add_conflicting_columns(documents(spark, rows)), tokenizer), expected
    )


def test_word_table_has_one_row_per_distinct_word(spark, tokenizer):
    word_table = bpe.build_word_table(
        documents(spark, [(1, "a b\na"), (2, " a  B"), (3, None)]), tokenizer
    )
    assert_rows_equal(word_table, [("a", 3, [320]), ("b", 1, [321]), ("B", 1, [321])])


def test_decode_spans_batches_without_shuffle(spark, tokenizer, split_finely):
    id_lists = [
        [320, 49407, 49406],
        [],
        None,
        [None, 10**6, 321],
        [10**6],
        list(range(5000)),
        [320],
        [320],
    ]
    encoded_df = add_conflicting_columns(
        documents(
            spark, [(1, ids) for ids in id_lists], "doc_id bigint, tokens array<int>"
        )
    )
    decoded_df = bpe.decode(
        encoded_df.drop("ids").withColumnRenamed("tokens", "ids"), tokenizer
    )
    reference_tokenizer = tokenizer.load()
    non_null_ids = (
        [token_id for token_id in ids or [] if token_id is not None] for ids in id_lists
    )
    expected = [
        (1, reference_tokenizer.decode(ids, skip_special_tokens=False))
        for ids in non_null_ids
    ]
    assert_rows_equal(
        check_and_drop_conflicting_columns(decoded_df.selectExpr("*", "'ids' AS ids")),
        expected,
    )
    assert (
        "hashpartitioning"
        not in decoded_df._jdf.queryExecution().executedPlan().toString()
    )


def test_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="white space"):
        bpe.WordTokenizer.from_file(
            os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
        )


def test_round_trip_handles_empty_input_and_null_text(spark, tokenizer, no_documents):
    assert (
        collect_sorted_rows(bpe.decode(bpe.encode(no_documents, tokenizer), tokenizer))
        == []
    )
    assert_rows_equal(
        bpe.decode(bpe.encode(documents(spark, [(1, None)]), tokenizer), tokenizer),
        [(1, "")],
    )
