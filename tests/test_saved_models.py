"""Check the saved models' replies and losses against an unbatched forward pass over each full sequence."""

import numpy as np
import onnxruntime
import pytest

from basketloom.jobs.answers import evaluate_models
from basketloom.operators.training.generation import SavedModel
from basketloom.plans import inference
from basketloom.sources.tables import load_table
from tests import brute_force
from tests.comparing import assert_rows_equal, collect_sorted_rows


@pytest.fixture(scope="module")
def models(small_tables) -> dict[str, dict]:
    options = onnxruntime.SessionOptions()
    options.intra_op_num_threads = 1
    rows = brute_force.read_table_rows(small_tables, "saved_models")
    return {
        row["model_name"]: row
        | {"session": onnxruntime.InferenceSession(row["content"], options)}
        for row in rows
    }


def compute_logits(
    model: dict, token_ids: list[int], pixels: list[float]
) -> np.ndarray:
    inputs = {
        "input_ids": np.array([token_ids]),
        "attention_mask": np.ones((1, len(token_ids)), np.int64),
        "pixel_values": np.float32(pixels).reshape(1, 3, 16, 16),
        "state": np.zeros((1, 8), np.float32),
    }
    return model["session"].run(["logits"], inputs)[0][0]


def test_replies_match_greedy_decoding(spark, small_tables, models):
    image_contents = brute_force.load_image_contents(small_tables)
    answers = collect_sorted_rows(inference.generate_answers(spark, small_tables))
    prompts = sorted(
        brute_force.read_table_rows(small_tables, "image_prompts"),
        key=lambda row: row["prompt_id"],
    )
    for prompt, (prompt_id, token_ids, reply, finish_reason) in zip(
        prompts, answers, strict=True
    ):
        assert prompt_id == prompt["prompt_id"]
        if not (
            pixels := brute_force.pixel_values(image_contents.get(prompt["image_path"]))
        ):
            assert (token_ids, reply, finish_reason) == (None, None, "no_image")
            continue
        logits = compute_logits(
            models["final"],
            [*brute_force.tokenize(prompt["prompt"]), *token_ids[:-1]],
            pixels,
        )
        assert (
            token_ids == tuple(logits[-len(token_ids) :].argmax(axis=1))
            and 2 not in token_ids[:-1]
        )
        assert (finish_reason, token_ids[-1]) == ("end", 2) or (
            finish_reason,
            len(token_ids),
        ) == ("length", 128)
        assert reply == brute_force.decode(token_ids)


def test_losses_use_model_specific_special_token_ids(
    spark, small_tables, models, vocabulary, tmp_path
):
    image_contents = brute_force.load_image_contents(small_tables)
    expected = []
    eval_examples = [
        row
        for row in brute_force.read_table_rows(small_tables, "chat_examples")
        if row["split"] == "eval"
    ]
    for name, example in (
        (name, example) for name in ("base", "final") for example in eval_examples
    ):
        if not (
            pixels := brute_force.pixel_values(
                image_contents.get((example["images"] or [None])[0])
            )
        ):
            expected.append((name, example["example_id"], None, None))
            continue
        special_id_map = {
            32000: models[name]["image_id"],
            32001: models[name]["pad_id"],
        }
        token_ids = [
            special_id_map.get(token, token)
            for token in brute_force.tokenize(
                brute_force.render_chat(example["messages"])
            )
        ]
        steps = zip(compute_logits(models[name], token_ids, pixels), token_ids[1:])
        losses = [
            np.log(np.exp(logits, dtype=float).sum()) - logits[target]
            for logits, target in steps
            if target != special_id_map[32001]
        ]
        expected.append(
            (name, example["example_id"], len(losses), float(np.mean(losses)))
        )

    examples_df, images_df, models_df = (
        load_table(spark, small_tables, name)
        for name in ("chat_examples", "image_files", "saved_models")
    )
    saved_models = [
        SavedModel.from_table(models_df, name, vocabulary) for name in ("base", "final")
    ]
    assert_rows_equal(
        evaluate_models(examples_df, images_df, saved_models, str(tmp_path / "out")),
        expected,
        1e-5,
    )
    for name, _, num_tokens, loss in collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "out" / "summary"))
    ):
        assert loss * num_tokens == pytest.approx(
            sum(row[2] * row[3] for row in expected if row[0] == name and row[2])
        )
