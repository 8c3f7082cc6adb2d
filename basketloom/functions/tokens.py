"""Column functions that encode text to SentencePiece token ids and decode it back."""

import os
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field, replace
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, coalesce, when

# Special tokens always encode to a single id. Three are built into the vocabulary and two are appended to it.
DEFAULT_SPECIAL_TOKENS = {
    "<unk>": 0,
    "<s>": 1,
    "</s>": 2,
    "<image>": 32000,
    "<pad>": 32001,
}

# An id takes about 50 bytes as a Python object, so convert only about this many text bytes or ids at a time.
_SLICE_LENGTH = 1 << 18


def _slice_by_length(batch: pa.Array, lengths: pa.Array) -> Iterator[pa.Array]:
    """Split a batch into slices whose row ``lengths``, excluding the last row, sum to less than ``_SLICE_LENGTH``."""
    lengths = lengths.fill_null(0).to_numpy()
    starts = np.unique(
        (np.cumsum(lengths) - lengths) // _SLICE_LENGTH, return_index=True
    )[1].tolist()
    return (
        batch.slice(start, end - start)
        for start, end in zip(starts, [*starts[1:], len(batch)])
    )


def _load(model: bytes):
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_proto=model)


def _build_special_tokens(image_id: int, pad_id: int) -> dict[str, int]:
    return {"<image>": image_id, "<pad>": pad_id}


@dataclass(frozen=True)
class Vocabulary:
    """A SentencePiece model and its special token ids. The model is serialised with the job, so executors need no file."""

    model: bytes = field(repr=False)
    markers: Mapping[str, int] = field(default_factory=DEFAULT_SPECIAL_TOKENS.copy)
    start_id: int | None = 1
    end_id: int = 2
    pad_id: int = 32001

    def __post_init__(self) -> None:
        """A special id that is also an ordinary piece would turn real text into padding or pictures."""
        processor = _load(self.model)
        for token, token_id in (*self.markers.items(), ("<pad>", self.pad_id)):
            if token_id < 0:
                raise ValueError(
                    f"the id of {token} must not be negative, got {token_id}"
                )
            if (
                token_id >= processor.vocab_size()
                or processor.is_control(token_id)
                or processor.is_unknown(token_id)
            ):
                continue
            if (piece := processor.id_to_piece(token_id)) not in self.markers:
                raise ValueError(
                    f"the id {token_id} of {token} is the ordinary piece {piece!r} of this vocabulary"
                )

    def with_special_ids(self, image_id: int, pad_id: int) -> "Vocabulary":
        """Return a copy with model-specific ids for ``<image>`` and ``<pad>``."""
        return replace(
            self,
            markers={**self.markers, **_build_special_tokens(image_id, pad_id)},
            pad_id=pad_id,
        )

    @classmethod
    def from_file(
        cls, path: str, image_id: int | None = None, pad_id: int | None = None
    ) -> "Vocabulary":
        """Load a model file, including its BOS and EOS ids. The image and pad ids default to the next two unused ids."""
        model = Path(path).read_bytes()
        processor = _load(model)
        image_id = processor.vocab_size() if image_id is None else image_id
        pad_id = processor.vocab_size() + 1 if pad_id is None else pad_id
        builtin_tokens = {
            "<unk>": processor.unk_id(),
            "<s>": processor.bos_id(),
            "</s>": processor.eos_id(),
        }
        special_tokens = _build_special_tokens(image_id, pad_id) | {
            token: token_id
            for token, token_id in builtin_tokens.items()
            if token_id >= 0
        }
        return cls(
            model, special_tokens, special_tokens.get("<s>"), processor.eos_id(), pad_id
        )

    @classmethod
    def installed(
        cls, name: str = "piece_bpe_32k", folder: str | None = None, **special_ids
    ) -> "Vocabulary":
        """Load a vocabulary by name from ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
        if not (folder := folder or os.environ.get("TOKENIZER_DIR")):
            raise ValueError(
                f"Give a vocabulary file, or set TOKENIZER_DIR to a folder with {name}.model"
            )
        return cls.from_file(os.path.join(folder, f"{name}.model"), **special_ids)


def encode_text(text: Column, vocabulary: Vocabulary) -> Column:
    """Encode text as token ids, prefixed with the BOS id if any. Special tokens map to one id; null is treated as empty."""
    model = vocabulary.model
    special_tokens = dict(vocabulary.markers)
    prefix_ids = [] if vocabulary.start_id is None else [vocabulary.start_id]
    special_token_pattern = (
        "|".join(map(re.escape, sorted(special_tokens, key=len, reverse=True)))
        or "(?!)"
    )
    split_regex = re.compile(f"({special_token_pattern})")

    @arrow_udf("array<int>")
    def encode_text_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        processor = _load(model)
        for batch in (
            chunk
            for full_batch in batches
            for chunk in _slice_by_length(full_batch, pc.binary_length(full_batch))
        ):
            segments_by_row = [
                split_regex.split(text or "") for text in batch.to_pylist()
            ]
            # A template repeats the same segments in every row, so deduplicate them before encoding.
            distinct_segments = list(
                {segment for segments in segments_by_row for segment in segments}
            )
            ids_by_segment = dict(
                zip(
                    distinct_segments,
                    processor.encode(distinct_segments, num_threads=1),
                )
            )
            ids_by_segment.update(
                (token, [token_id]) for token, token_id in special_tokens.items()
            )
            sequences = [prefix_ids.copy() for _ in segments_by_row]
            for sequence, segments in zip(sequences, segments_by_row):
                for segment in segments:
                    sequence += ids_by_segment[segment]
            yield pa.array(sequences, pa.list_(pa.int32()))

    return encode_text_udf(text)


def filter_known_ids(
    ids: Column, vocabulary: Vocabulary, skip_special: bool = True
) -> Column:
    """Drop out-of-vocabulary ids, and special token ids if ``skip_special``. A null array is treated as empty."""
    vocab_size = _load(vocabulary.model).vocab_size()
    special_ids = list(vocabulary.markers.values())

    def is_known(token_id: Column) -> Column:
        return when(token_id.isin(special_ids), not skip_special).otherwise(
            token_id.between(0, vocab_size - 1)
        )

    return F.filter(coalesce(ids, array()), is_known)


def decode_ids(ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode the output of :func:`filter_known_ids` to text, keeping special tokens. Invalid UTF-8 becomes U+FFFD."""
    model = vocabulary.model
    special_tokens_by_id = {
        token_id: token for token, token_id in vocabulary.markers.items()
    }

    @arrow_udf("string")
    def decode_ids_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        processor = _load(model)

        def decode_segments(sequence: list[int]) -> Iterator[str]:
            start = 0
            for end in [
                index
                for index, token_id in enumerate(sequence)
                if token_id in special_tokens_by_id
            ]:
                yield processor.decode(sequence[start:end]) + special_tokens_by_id[
                    sequence[end]
                ]
                start = end + 1
            yield processor.decode(sequence[start:])

        for batch in (
            chunk
            for full_batch in batches
            for chunk in _slice_by_length(full_batch, full_batch.value_lengths())
        ):
            yield pa.array(
                ["".join(decode_segments(sequence)) for sequence in batch.to_pylist()],
                pa.string(),
            )

    return decode_ids_udf(ids)
