"""Remove word spans from documents."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_set,
    make_valid_utf8,
    sort_array,
    struct,
)

from basketloom.llm.arrays import Lists, sizes_to_offsets, run_start_mask
from basketloom.llm.documents import ROW_KEY, join_annotations
from basketloom.llm.words import Words, slice_text_batches
from basketloom.sources.scratch import materialize

_REMOVAL_RESULT_TYPE = "struct<text:string,removed_spans:array<struct<start:bigint,end:bigint>>,removed_words:bigint>"


def _merge_spans(
    words: Words, spans: pa.ListArray, min_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge each text's sorted spans where they overlap or are adjacent. Return text indices, word starts and ends."""
    text_indices = np.repeat(np.arange(len(spans)), spans.value_lengths().fill_null(0))
    starts, ends = (
        spans.flatten().field(name).to_numpy() + words.offsets[text_indices]
        for name in ("start", "end")
    )
    max_ends = np.maximum.accumulate(ends)
    is_new_span = run_start_mask(text_indices) | (starts > np.roll(max_ends, 1))
    text_indices, starts, ends = (
        text_indices[is_new_span],
        starts[is_new_span],
        max_ends[np.roll(is_new_span, -1)],
    )
    is_long_enough = ends - starts >= np.minimum(
        min_words, np.diff(words.offsets)[text_indices]
    )
    return text_indices[is_long_enough], starts[is_long_enough], ends[is_long_enough]


def _remove_batch_spans(batch: pa.RecordBatch, min_words: int) -> pa.StructArray:
    words = Words.split(batch["text"])
    text_indices, starts, ends = _merge_spans(words, batch["stretches"], min_words)
    spans = [
        words.code_points(text_indices, positions)
        for positions in (words.starts[starts], words.ends[ends - 1])
    ]
    offsets = sizes_to_offsets(np.bincount(text_indices, minlength=batch.num_rows))

    def iter_cleaned_texts() -> Iterator[str | None]:
        for text, low, high in zip(batch["original"].to_pylist(), offsets, offsets[1:]):
            retained_ranges = zip([0, *spans[1][low:high]], [*spans[0][low:high], None])
            yield (
                "".join(text[start:end] for start, end in retained_ranges)
                if high > low
                else text
            )

    removed_spans = pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(spans, ["start", "end"])
    )
    return pa.StructArray.from_arrays(
        [
            pa.array(iter_cleaned_texts(), pa.string()),
            removed_spans,
            Lists(ends - starts, offsets).sums(),
        ],
        ["text", "removed_spans", "removed_words"],
    )


def remove_word_spans(
    docs: DataFrame, spans: DataFrame, min_words: int = 1
) -> DataFrame:
    """Remove ``spans`` (row key, ``start`` and ``end`` as word offsets) from ``text``.

    Overlapping or adjacent spans are merged. A merged span shorter than ``min_words`` is not removed unless it covers
    the whole text. Adds ``removed_spans``, as end-exclusive code point offsets into the original text, and
    ``removed_words``. Whitespace around a removed span is preserved, and null text stays null.
    """

    @arrow_udf(_REMOVAL_RESULT_TYPE)
    def remove_spans(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        batch = pa.record_batch(
            {"text": texts.fill_null(""), "original": texts, "stretches": span_lists}
        )
        return pa.concat_arrays(
            [
                _remove_batch_spans(chunk, min_words)
                for chunk in slice_text_batches([batch])
            ]
        )

    # Intermediate values reuse a result column's name, so they cannot collide with a pass-through column.
    sorted_spans = sort_array(collect_set(struct("start", "end"))).alias(
        "removed_spans"
    )
    result = col("removed_spans")
    return (
        join_annotations(
            docs, materialize(spans.groupBy(*ROW_KEY).agg(sorted_spans), "cuts")
        )
        .withColumn(
            "removed_spans", remove_spans(make_valid_utf8("text"), "removed_spans")
        )
        .withColumns(
            {name: result[name] for name in ("text", "removed_spans", "removed_words")}
        )
    )
