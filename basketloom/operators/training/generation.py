"""Batch inference with a saved model: generate replies to prompts and compute the loss on conversations."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, element_at, isnotnull, when

from basketloom.functions.pixels import ImageSpec
from basketloom.functions.tokens import Vocabulary
from basketloom.operators.training.tokenizing import decode_tokens

# Takes ``input_ids`` and ``attention_mask`` of shape (rows, tokens), ``pixel_values`` of shape (rows, 3, size, size),
# and the state returned for the preceding tokens (None on the first call). Returns the logits, of shape
# (rows, tokens, vocabulary), and the updated state, an array with one entry per row.
Model = Callable[
    [np.ndarray, np.ndarray, np.ndarray, np.ndarray | None],
    tuple[np.ndarray, np.ndarray],
]
ModelLoader = Callable[[], Model]

# Approximate number of tokens per forward pass. Bounds the memory used by logits regardless of sequence length.
_TOKENS_PER_CALL = 128

# Within this range, a float32 sum of exponentials has neither overflowed nor lost a significant term to underflow.
_SAFE_EXP_SUM_RANGE = (1e-20, 1e30)


def onnx_model(model: str | Broadcast) -> ModelLoader:
    """Return a loader for an ONNX model.

    The model must take ``input_ids``, ``attention_mask``, ``pixel_values`` and ``state``, and output ``logits`` and
    ``next_state``. ``model`` is either a path accessible to every executor or a broadcast of the file's bytes.
    """

    def load() -> Model:
        import onnxruntime

        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = TaskContext.get().cpus()
        path_or_bytes = model if isinstance(model, str) else model.value
        session = onnxruntime.InferenceSession(
            path_or_bytes, options, onnxruntime.get_available_providers()
        )
        [state_shape] = (
            input_spec.shape[1:]
            for input_spec in session.get_inputs()
            if input_spec.name == "state"
        )

        def forward(
            ids: np.ndarray,
            mask: np.ndarray,
            pixels: np.ndarray,
            state: np.ndarray | None,
        ):
            state = (
                np.zeros((len(ids), *state_shape), np.float32)
                if state is None
                else state
            )
            inputs = {
                "input_ids": ids,
                "attention_mask": mask,
                "pixel_values": pixels,
                "state": state,
            }
            return session.run(["logits", "next_state"], inputs)

        return forward

    return load


@dataclass(frozen=True)
class SavedModel:
    """A named model loader and a vocabulary configured with that model's special token ids."""

    name: str
    load: ModelLoader
    vocabulary: Vocabulary

    @classmethod
    def from_table(
        cls, models: DataFrame, name: str, vocabulary: Vocabulary
    ) -> "SavedModel":
        """Load a model by name from a ``(model_name, image_id, pad_id, content)`` table.

        The ONNX file cannot be larger than 2 GB.
        """
        rows = models.where(col("model_name") == name).take(2)
        if len(rows) != 1:
            raise ValueError(f"expected exactly one saved model named {name!r}")
        vocabulary = vocabulary.with_special_ids(rows[0].image_id, rows[0].pad_id)
        return cls(
            name,
            onnx_model(
                models.sparkSession.sparkContext.broadcast(bytes(rows[0].content))
            ),
            vocabulary,
        )


def _read(
    model: Model, ids: np.ndarray, mask: np.ndarray, pixels: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Run the model over the sequences in chunks, yielding each chunk's logits and the updated state."""
    state = None
    chunk_size = max(1, _TOKENS_PER_CALL // len(ids))
    for start in range(0, ids.shape[1], chunk_size):
        logits, state = model(
            ids[:, start : start + chunk_size],
            mask[:, start : start + chunk_size],
            pixels,
            state,
        )
        yield logits, state


def _greedy_decode(
    model: Model,
    prompts: list[list[int]],
    pixels: np.ndarray,
    pad_id: int,
    end_id: int,
    max_new_tokens: int,
) -> list[list[int]]:
    """Generate replies by greedy decoding. Each token is fed once, and finished rows are dropped from the batch."""
    lengths = np.array([len(prompt) for prompt in prompts])
    mask = (np.arange(lengths.max(), 0, -1) <= lengths[:, None]).astype(np.int64)
    ids = np.full(mask.shape, pad_id, np.int64)
    ids[mask == 1] = np.concatenate(prompts)
    for logits, state in _read(model, ids, mask, pixels):
        next_tokens = logits[:, -1].argmax(axis=1)
    replies: list[list[int]] = [[] for _ in prompts]
    active_rows = np.arange(len(prompts))
    for num_generated in range(1, max_new_tokens + 1):
        for row, token in zip(active_rows, next_tokens.tolist()):
            replies[row].append(token)
        unfinished = next_tokens != end_id
        if num_generated == max_new_tokens or not unfinished.any():
            break
        active_rows = active_rows[unfinished]
        ids = next_tokens[unfinished, None]
        logits, state = model(
            ids, np.ones_like(ids), pixels[active_rows], state[unfinished]
        )
        next_tokens = logits[:, -1].argmax(axis=1)
    return replies


def generate_replies(
    inputs: DataFrame,
    load_model: ModelLoader,
    vocabulary: Vocabulary,
    image_spec: ImageSpec = ImageSpec(),
    max_new_tokens: int = 128,
    batch_size: int = 16,
) -> DataFrame:
    """Generate ``(prompt_id, token_ids, reply, finish)`` from prepared inference inputs.

    Each task loads the model once. ``finish`` is the stop reason: ``end``, ``length``, or ``no_image`` for a prompt
    without a valid image, whose reply is null.
    """
    if max_new_tokens < 1 or batch_size < 1:
        raise ValueError("max_new_tokens and batch_size must be positive")
    size = image_spec.size
    pad_id = vocabulary.pad_id
    end_id = vocabulary.end_id

    def generate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = None
        for batch in batches:
            model = model or load_model()
            prompts, replies = batch["input_ids"].to_pylist(), {}
            # Batch prompts of similar length together to minimize padding.
            valid_rows = np.flatnonzero(
                batch["pixel_values"].is_valid().to_numpy(zero_copy_only=False)
            )
            valid_rows = sorted(valid_rows.tolist(), key=lambda row: len(prompts[row]))
            for start in range(0, len(valid_rows), batch_size):
                rows = valid_rows[start : start + batch_size]
                pixels = (
                    batch["pixel_values"]
                    .take(rows)
                    .flatten()
                    .to_numpy()
                    .reshape(-1, 3, size, size)
                )
                ids = [prompts[row] for row in rows]
                replies.update(
                    zip(
                        rows,
                        _greedy_decode(
                            model, ids, pixels, pad_id, end_id, max_new_tokens
                        ),
                    )
                )
            token_ids = pa.array(
                map(replies.get, range(len(batch))), pa.list_(pa.int32())
            )
            yield pa.record_batch(
                {"prompt_id": batch["prompt_id"], "token_ids": token_ids}
            )

    inputs = inputs.select("prompt_id", "input_ids", "pixel_values")
    generated = inputs.mapInArrow(generate, "prompt_id bigint, token_ids array<int>")
    has_reply = isnotnull("token_ids")
    finish = (
        when(~has_reply, "no_image")
        .when(element_at("token_ids", -1) == end_id, "end")
        .otherwise("length")
    )
    return decode_tokens(generated, vocabulary).select(
        "prompt_id",
        "token_ids",
        when(has_reply, col("text")).alias("reply"),
        finish.alias("finish"),
    )


def _logsumexp(logits: np.ndarray) -> np.ndarray:
    """Compute ``ln(sum(exp(row)))`` for each row in a single pass, reusing a buffer that stays in the CPU cache.

    Only rows whose sum falls outside the safe range are recomputed, with their maximum logit subtracted first.
    """
    buffer = np.empty(logits.shape[1], np.result_type(logits, np.float32))
    shifts = np.zeros(len(logits))
    with np.errstate(over="ignore"):
        exp_sums = np.array(
            [np.exp(row, out=buffer, dtype=buffer.dtype).sum() for row in logits], float
        )
    for row in np.flatnonzero(
        (exp_sums < _SAFE_EXP_SUM_RANGE[0]) | (exp_sums > _SAFE_EXP_SUM_RANGE[1])
    ):
        shifts[row] = max_logit = logits[row].max()
        exp_sums[row] = np.exp(
            np.subtract(logits[row], max_logit, out=buffer), out=buffer
        ).sum()
    return np.log(exp_sums) + shifts


def _compute_token_nll(model: Model, ids: np.ndarray, pixels: np.ndarray) -> np.ndarray:
    """Compute the negative log-likelihood of each token after the first."""
    nll, offset = np.empty(len(ids) - 1), 0
    for (logits,), _ in _read(
        model, ids[None, :-1], np.ones_like(ids[None, :-1]), pixels
    ):
        target_logits = logits[
            np.arange(len(logits)), ids[offset + 1 : offset + 1 + len(logits)]
        ]
        nll[offset : offset + len(logits)] = _logsumexp(logits) - target_logits
        offset += len(logits)
    return nll


def sequence_loss(
    input_ids: Column, pixel_values: Column, model: SavedModel, image_spec: ImageSpec
) -> Column:
    """Return a struct of the number of target ``tokens`` and their mean ``loss``, or null if there is no image.

    The targets are all non-padding tokens after the first, consistent with ``mask_labels``.
    """
    load_model = model.load
    pad_id = model.vocabulary.pad_id
    size = image_spec.size

    def compute_loss(
        model_fn: Model, ids: pa.ListScalar, pixels: pa.ListScalar
    ) -> tuple[int, float | None] | None:
        if not pixels.is_valid:
            return None
        ids = ids.values.to_numpy().astype(np.int64)
        nll = _compute_token_nll(
            model_fn, ids, pixels.values.to_numpy().reshape(1, 3, size, size)
        )[ids[1:] != pad_id]
        return len(nll), nll.mean() if len(nll) else None

    @arrow_udf("struct<tokens:int,loss:double>")
    def losses(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        model_fn = None
        for batch in batches:
            model_fn = model_fn or load_model()
            rows = [compute_loss(model_fn, *row) for row in zip(*batch)]
            yield pa.array(
                rows, pa.struct({"tokens": pa.int32(), "loss": pa.float64()})
            )

    return losses(input_ids, pixel_values)
