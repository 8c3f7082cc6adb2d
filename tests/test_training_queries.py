"""Tests for text and image queries that cannot be expressed in SQL, checked against pure Python references."""

import itertools
from collections import Counter, defaultdict

import numpy as np

from basketloom.plans import inference, training
from tests import brute_force
from tests.brute_force import read_table_rows
from tests.comparing import assert_rows_equal, collect_sorted_rows, run_sql

FLOAT_TOLERANCE = 1e-6


def test_tokenize_texts(spark, tables):
    tokens_by_doc = {
        row["doc_id"]: brute_force.tokenize(row["text"])
        for row in read_table_rows(tables, "documents")
    }
    assert_rows_equal(
        training.tokenize_texts(spark, tables),
        [(doc_id, tokens, len(tokens)) for doc_id, tokens in tokens_by_doc.items()],
    )


def test_preprocess_images(spark, tables):
    expected = [
        (path, brute_force.pixel_values(content))
        for path, content in brute_force.load_image_contents(tables).items()
    ]
    assert_rows_equal(
        training.preprocess_images(spark, tables), expected, FLOAT_TOLERANCE
    )


def test_resize_images_bicubic(spark, tables):
    files = brute_force.load_image_contents(tables)
    actual = dict(collect_sorted_rows(training.resize_images_bicubic(spark, tables)))
    assert actual.keys() == files.keys()
    for path, pixels in actual.items():
        expected = brute_force.resize_image(files[path], smooth=True)
        assert (
            pixels is None
            if expected is None
            else np.abs(np.subtract(pixels, expected)).max() < 0.501
        )


def test_validate_examples(spark, tables):
    files = brute_force.load_image_contents(tables)
    expected = []
    for row in read_table_rows(tables, "chat_examples"):
        path = (row["images"] or [None])[0]
        pixels = brute_force.rgb_rows(files.get(path))
        blocks = [
            block
            for message in row["messages"] or []
            if message
            for block in message["content"] or []
            if block
        ]
        marker_count = sum(block["type"] == "image" for block in blocks)
        error_checks = {
            "no_messages": not row["messages"],
            "no_image": path is None,
            "missing_file": path not in files,
            "unreadable_file": pixels is None,
            "marker_count": marker_count != 1,
        }
        first_error = next(
            (name for name, failed in error_checks.items() if failed), None
        )
        size = (len(pixels), len(pixels[0])) if pixels else (None, None)
        expected.append(
            (row["example_id"], row["split"], path, *size, marker_count, first_error)
        )
    assert_rows_equal(training.validate_examples(spark, tables), expected)


def test_collate_examples(spark, tables):
    assert_rows_equal(
        training.collate_examples(spark, tables),
        brute_force.collate_examples(tables),
        FLOAT_TOLERANCE,
    )


def test_collate_conversations(spark, tables):
    _, conversations = run_sql(training.BUILD_EXAMPLES_SQL, tables)
    texts = {
        key: brute_force.render_chat(messages, gap="")
        for key, _, messages in conversations
    }
    assert_rows_equal(
        training.collate_conversations(spark, tables),
        brute_force.collate(texts, 3, salt=None),
    )


def test_resume_shard_export(spark, tables):
    rows_by_shard = defaultdict(list)
    for (
        split,
        shard,
        _,
        _,
        batch,
        step,
        _,
        mask,
        _,
        pixels,
    ) in brute_force.collate_examples(tables):
        rows_by_shard[split, shard].append(
            (batch, step, sum(mask), mask.count(0), pixels is None)
        )
    expected = []
    for key, rows in rows_by_shard.items():
        batches, steps, *counts = zip(*rows)
        expected.append(
            (*key, len(rows), len(set(batches)), len(set(steps)), *map(sum, counts))
        )
    assert_rows_equal(training.resume_shard_export(spark, tables), expected)


def test_padding_by_batch_size(spark, tables):
    collated_rows = brute_force.collate_examples(tables)
    expected = []
    for split, batch_size in itertools.product(
        {row[0] for row in collated_rows}, (1, 2, 4, 8, 16, 32)
    ):
        batches = defaultdict(list)
        for row_split, shard, shard_pos, *_, mask, _, _ in collated_rows:
            if row_split == split:
                batches[shard, shard_pos // batch_size].append(sum(mask))
        token_count = sum(map(sum, batches.values()))
        padded_sizes = [len(batch) * max(batch) for batch in batches.values()]
        expected.append(
            (
                split,
                batch_size,
                len(batches),
                token_count,
                sum(padded_sizes) - token_count,
                max(padded_sizes),
            )
        )
    assert_rows_equal(training.padding_by_batch_size(spark, tables), expected)


def test_prepare_inference_inputs(spark, tables):
    files = brute_force.load_image_contents(tables)
    expected = []
    for row in read_table_rows(tables, "image_prompts"):
        token_ids = brute_force.tokenize(row["prompt"])
        expected.append(
            (
                row["prompt_id"],
                token_ids,
                [1] * len(token_ids),
                brute_force.pixel_values(files.get(row["image_path"])),
            )
        )
    assert_rows_equal(
        inference.prepare_inference_inputs(spark, tables), expected, FLOAT_TOLERANCE
    )


def test_decode_tokens(spark, tables):
    expected = set()
    for row in read_table_rows(tables, "model_outputs"):
        token_ids = brute_force.filter_text_ids(row["token_ids"])
        expected.add(
            (
                row["output_id"],
                row["prompt_id"],
                len(token_ids),
                brute_force.decode(token_ids),
            )
        )
    assert_rows_equal(inference.decode_tokens(spark, tables), expected)


def test_answer_accuracy(spark, tables):
    reference_answers = defaultdict(set)
    for row in read_table_rows(tables, "image_prompts"):
        reference_answers[row["prompt_id"]] = {
            reply.lower().strip(" .") for reply in row["human_replies"] or [] if reply
        } - {""}
    output_counts = Counter()
    rated_counts = Counter()
    correct_counts = Counter()
    for row in {
        row["output_id"]: row for row in read_table_rows(tables, "model_outputs")
    }.values():
        model, answers = (
            row["model_name"] or "unknown",
            reference_answers[row["prompt_id"]],
        )
        output_counts[model] += 1
        rated_counts[model] += bool(answers)
        correct_counts[model] += (
            brute_force.decode(row["token_ids"]).lower().strip(" .") in answers
        )
    expected = [
        (
            model,
            count,
            rated_counts[model],
            correct_counts[model],
            (
                correct_counts[model] / rated_counts[model]
                if rated_counts[model]
                else None
            ),
        )
        for model, count in output_counts.items()
    ]
    assert sum(correct_counts.values()) > 0
    assert_rows_equal(inference.answer_accuracy(spark, tables), expected)
