"""Tests for the parameters of the training data operators. All chat messages and images are synthetic."""

import numpy as np
import pytest

from basketloom.functions.pixels import ImageSpec
from basketloom.functions.tokens import Vocabulary
from basketloom.operators.training.batching import (
    assign_batches,
    mask_labels,
    pad_batches,
    shard_examples,
)
from basketloom.operators.training.chat import ChatTemplate, RoleStyle, render_chat
from basketloom.operators.training.generation import generate_replies
from basketloom.operators.training.images import preprocess_images
from basketloom.operators.training.tokenizing import decode_tokens, tokenize_texts
from basketloom.sources.tables import MESSAGES_TYPE
from tests import brute_force
from tests.comparing import assert_rows_equal
from tests.made_up import IMAGE_BLOCK, message, png


def test_preprocess_images_supports_large_size_and_custom_mean_and_std(spark):
    solid_png = png(np.full((2, 3, 3), (255, 0, 51), np.uint8))
    files_df = spark.createDataFrame(
        [(str(n), solid_png if n % 7 else b"") for n in range(60)],
        "path string, content binary",
    )
    spec = ImageSpec(
        336, mean=(0.5, 0.5, 0.0), std=(0.25, 0.5, 0.1), resample="bicubic"
    )
    actual_df = preprocess_images(files_df.coalesce(1), spec).selectExpr(
        "path", "array_size(pixel_values)", "array_distinct(pixel_values)"
    )
    assert_rows_equal(
        actual_df,
        [
            (str(n), 3 * 336 * 336, [2.0, -1.0]) if n % 7 else (str(n), None, None)
            for n in range(60)
        ],
    )


def test_render_chat_supports_custom_template(spark):
    chat = [
        message("system", "Brief"),
        message("user", IMAGE_BLOCK, "Hi"),
        message("bot", "Yo"),
    ]
    template = ChatTemplate(
        "> ",
        {"system": RoleStyle("[", "]"), "user": RoleStyle("Q:", "\n")},
        RoleStyle("A:", ends=True),
        "@",
        "$",
    )
    rendered_df = render_chat(
        spark.createDataFrame([(chat,)], f"messages {MESSAGES_TYPE}"), template
    )
    assert rendered_df.first().text == "> [Brief]Q:@Hi\nA:Yo$"


def test_tokenize_and_decode_round_trip(spark, vocabulary):
    texts = [
        "Hi",
        "",
        "  two  spaces \n",
        "茶器 😀 é é",
        "a<image>b</s>",
        "word " * 20_000,
    ]
    tokenized_df = tokenize_texts(
        spark.createDataFrame(list(enumerate(texts)), "key int, text string"),
        vocabulary,
    )
    decoded_df = decode_tokens(
        tokenized_df, vocabulary, "input_ids", skip_special=False
    )
    assert_rows_equal(
        decoded_df.select("key", "text"), enumerate(f"<s>{text}" for text in texts)
    )


def test_special_tokens_and_start_id_are_configurable(spark, vocabulary):
    custom_vocab = Vocabulary(
        vocabulary.model, {"[x]": 40_000, "[x]]": 40_001}, start_id=None
    )
    tokenized_df = tokenize_texts(
        spark.createDataFrame([("[x]]Hi[x]",)], "text string"), custom_vocab
    )
    assert tokenized_df.first().input_ids == [40_001, 15359, 40_000]


def test_special_ids_are_configurable_and_cannot_collide_with_regular_tokens(
    spark, vocabulary, monkeypatch
):
    custom_vocab = Vocabulary.installed(image_id=32_003, pad_id=2)
    tokenized_df = tokenize_texts(
        spark.createDataFrame([("<image>Hi<pad></s>",)], "text string"), custom_vocab
    )
    assert tokenized_df.first().input_ids == [
        1,
        32_003,
        15359,
        2,
        2,
    ] and custom_vocab == vocabulary.with_special_ids(32_003, 2)
    for image_id, pad_id in ((15359, 32_001), (32_000, 100)):
        with pytest.raises(ValueError, match="ordinary piece"):
            vocabulary.with_special_ids(image_id, pad_id)
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        Vocabulary.installed()


@pytest.mark.parametrize(
    ("examples", "shards", "shuffle"), [(5, 3, False), (2, 5, False), (41, 3, True)]
)
def test_shards_are_padded_to_equal_size_by_wrapping_around(
    spark, examples, shards, shuffle
):
    sharded_df = shard_examples(
        spark.range(examples),
        shards,
        seed=7,
        epoch=2,
        shuffle=shuffle,
        id_col="id",
        by=(),
    )
    expected_shards = brute_force.assign_shards(
        range(examples), shards, "7:2:" if shuffle else None
    )
    expected = [
        (key, shard, pos, pos // 4, pos // 12)
        for shard, keys in enumerate(expected_shards)
        for pos, key in enumerate(keys)
    ]
    assert_rows_equal(
        assign_batches(sharded_df, batch_size=4, accumulation=3), expected
    )


def test_labels_are_masked_by_token_id_unless_disabled(spark):
    padded_df = pad_batches(
        spark.createDataFrame(
            [(0, [1, 2]), (0, [1, 6, 2])], "batch int, input_ids array<int>"
        ),
        2,
        by=["batch"],
    )
    assert_rows_equal(
        mask_labels(padded_df, 2, -1),
        [(0, [1, 2, 2], [1, 1, 0], [1, -1, -1]), (0, [1, 6, 2], [1, 1, 1], [1, 6, -1])],
    )
    assert_rows_equal(
        mask_labels(padded_df, None).select("labels"), [([1, 2, 2],), ([1, 6, 2],)]
    )


def test_rejects_invalid_parameters(spark):
    df = spark.range(1)
    for invalid_call in (
        lambda: shard_examples(df, 0),
        lambda: assign_batches(df, batch_size=0),
        lambda: pad_batches(df, 0, side="middle"),
        lambda: ImageSpec(std=(1, 0, 1)),
        lambda: ImageSpec(resample="blur"),
    ):
        with pytest.raises(ValueError):
            invalid_call()


def test_batched_generation_matches_per_prompt_generation(spark, vocabulary):
    def predict_next_token(token_ids, pixel_sum):
        """Return a deterministic fake prediction that depends on all previous tokens and on the image."""
        total = int(sum(token_ids) + len(token_ids) * pixel_sum)
        return 2 if total % 7 == 0 else 300 + total % 500

    def fake_model(input_ids, attention_mask, pixel_values, state):
        totals = (
            (input_ids + pixel_values.sum(axis=(1, 2, 3))[:, None]) * attention_mask
        ).cumsum(axis=1)
        totals += 0 if state is None else state[:, None]
        return (
            np.eye(800)[
                [[predict_next_token([total], 0) for total in row] for row in totals]
            ],
            totals[:, -1],
        )

    prompts = [
        (
            prompt_id,
            [1, *range(400, 400 + prompt_id % 40)],
            [float(prompt_id), 0.0, 1.0] if prompt_id % 10 else None,
        )
        for prompt_id in range(60)
    ]
    expected = []
    for prompt_id, token_ids, pixels in prompts:
        reply = []
        while pixels and len(reply) < 6 and reply[-1:] != [2]:
            reply.append(predict_next_token(token_ids + reply, sum(pixels)))
        finish_reason = "end" if reply[-1:] == [2] else "length"
        expected.append(
            (prompt_id, reply, brute_force.decode(reply), finish_reason)
            if pixels
            else (prompt_id, None, None, "no_image")
        )
    assert {row[-1] for row in expected} == {"end", "length", "no_image"}
    inputs_df = spark.createDataFrame(
        prompts, "prompt_id long, input_ids array<int>, pixel_values array<float>"
    ).coalesce(2)
    assert_rows_equal(
        generate_replies(
            inputs_df,
            lambda: fake_model,
            vocabulary,
            ImageSpec(size=1),
            max_new_tokens=6,
            batch_size=8,
        ),
        expected,
    )
