"""BPE encoding via a lookup table of distinct words, and decoding via a join to the vocabulary.

A corpus has far fewer distinct words than total words, so each distinct word is tokenized only once. Its token ids are
then joined back to its occurrences: frequent words, which would be hot keys, through a size-bounded broadcast, and all
others through a shuffle join. This requires a tokenizer that drops whitespace and never merges across it.
"""

import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_set,
    explode,
    octet_length,
    sort_array,
    struct,
)
from tokenizers import Tokenizer

from basketloom.llm.arrays import Lists, sizes_to_offsets
from basketloom.llm.documents import (
    ROW_KEY,
    ROW_KEY_SCHEMA,
    row_key,
    sanitized_text,
    split_words,
)
from basketloom.llm.frequent import collect_most_frequent
from basketloom.llm.words import hash_bytes
from basketloom.operators.common.skew import lookup
from basketloom.settings import Setting
from basketloom.sources.scratch import (
    materialize,
    scratch_path,
    scratch_scope,
    write_table,
)

# Maximum number of words to broadcast from the word table. Does not affect results.
BROADCAST_WORDS = Setting("spark.basketloom.broadcastWords", 1 << 20)

# Longer words are never broadcast, which also bounds the broadcast size in bytes.
_BROADCAST_WORD_BYTES = 32

_HASH_BATCH_SIZE = 1 << 16
_RARE_INDEX = -1
_RARE_WORD_SCHEMA = f"{ROW_KEY_SCHEMA}, position int, word string"


@dataclass(frozen=True)
class WordTokenizer:
    """A serialized ``tokenizers`` tokenizer that encodes words independently and decodes by joining with spaces."""

    definition: str

    @classmethod
    def from_file(cls, path: str) -> "WordTokenizer":
        """Read and validate a tokenizer file on the driver. It is shipped with the job, so executors need no copy."""
        tokenizer = cls(Path(path).read_text(encoding="utf-8"))
        text, *words = tokenizer.load().encode_batch(
            [" one\t two.\n3 ", "one", "two.", "3"], add_special_tokens=False
        )
        if text.ids != [token_id for word in words for token_id in word.ids]:
            raise ValueError(
                f"{path} encodes white space, so its words cannot be encoded one by one"
            )
        if json.loads(tokenizer.definition)["decoder"]:
            raise ValueError(f"{path} has a decoder, which does more than join pieces")
        return tokenizer

    def load(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        # Disable the cache: the word table replaces it, and it would outlive the tokenizer in a reused worker.
        tokenizer.model._resize_cache(0)
        return tokenizer


def _encode_words(
    tokenizer: WordTokenizer, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    encoder = None
    for batch in batches:
        encoder = encoder or tokenizer.load()
        encodings = encoder.encode_batch_fast(
            batch["word"].to_pylist(), add_special_tokens=False
        )
        yield batch.append_column(
            "ids",
            pa.array([encoding.ids for encoding in encodings], pa.list_(pa.int32())),
        )


def build_word_table(docs: DataFrame, tokenizer: WordTokenizer) -> DataFrame:
    """Materialize a ``(word, count, ids)`` table with one row per distinct word."""
    counts = (
        docs.select(explode(split_words(sanitized_text())).alias("word"))
        .groupBy("word")
        .count()
    )
    word_table = counts.mapInArrow(
        partial(_encode_words, tokenizer), "word string, count bigint, ids array<int>"
    )
    return materialize(word_table, "word-table")


def _hash_words(words: pa.Array) -> np.ndarray:
    if len(words) > _HASH_BATCH_SIZE:
        return np.concatenate(
            [
                _hash_words(words[: len(words) // 2]),
                _hash_words(words[len(words) // 2 :]),
            ]
        )
    lengths = pc.binary_length(words).to_numpy().astype(np.int64)
    joined = pc.binary_join(
        pa.ListArray.from_arrays([0, len(words)], words.cast(pa.binary())), b""
    )
    return hash_bytes(
        joined[0].as_py() + bytes(8), sizes_to_offsets(lengths)[:-1], lengths
    )


def _lookup_frequent_words(
    frequent: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[pa.RecordBatch, pa.Array, Lists]]:
    """Yield each batch, its flattened ``words``, and each word's index in ``frequent`` (``_RARE_INDEX`` if absent)."""
    frequent_words, hash_index = frequent.value, None
    for batch in batches:
        hash_index = (
            pd.Index(_hash_words(frequent_words)) if hash_index is None else hash_index
        )
        words = batch["words"].flatten()
        indices = hash_index.get_indexer(_hash_words(words)).astype(np.int32)
        is_match = pc.equal(
            frequent_words.take(pa.array(indices, mask=indices < 0)), words
        ).fill_null(False)
        indices[~is_match.to_numpy(zero_copy_only=False)] = _RARE_INDEX
        yield batch.drop_columns("words"), words, Lists(
            indices, sizes_to_offsets(batch["words"].value_lengths().to_numpy())
        )


def _extract_rare_words(
    frequent: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch, words, indices in _lookup_frequent_words(frequent, batches):
        rare = indices.with_values(np.arange(len(words))).where(
            indices.values == _RARE_INDEX
        )
        positions = pa.array(rare.values - indices.offsets[rare.owners], pa.int32())
        occurrences = batch.take(rare.owners).append_column("position", positions)
        yield occurrences.append_column("word", words.take(rare.values))


def _add_word_indices(
    frequent: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch, _, indices in _lookup_frequent_words(frequent, batches):
        yield batch.append_column("outline", indices.to_arrow())


def _assemble_token_ids(
    word_indices: Column, rare_ids: Column, frequent_ids: Broadcast
) -> Column:
    """Build a text's token ids by merging the broadcast ids of frequent words with ``rare_ids``, in word order."""

    @arrow_udf("array<int>")
    def merge_token_ids(index_lists: pa.Array, rare_id_lists: pa.Array) -> pa.Array:
        indices = Lists.from_arrow(index_lists)
        is_rare = indices.values == _RARE_INDEX
        frequent_word_ids = Lists(*frequent_ids.value).take(indices.values[~is_rare])
        sources = (is_rare, Lists.from_arrow(rare_id_lists.flatten())), (
            ~is_rare,
            frequent_word_ids,
        )
        sizes = np.empty(len(is_rare), np.int64)
        for mask, token_lists in sources:
            sizes[mask] = token_lists.sizes
        offsets = sizes_to_offsets(sizes)
        ids = np.empty(offsets[-1], np.int32)
        for mask, token_lists in sources:
            ids[np.repeat(mask, sizes)] = token_lists.values
        return Lists(ids, offsets[indices.offsets]).to_arrow()

    return merge_token_ids(word_indices, rare_ids)


def _broadcast_frequent_words(word_table: DataFrame) -> tuple[Broadcast, Broadcast]:
    """Broadcast the most frequent words, deduplicated by hash, and their token ids in the same order."""
    spark = word_table.sparkSession
    frequent = collect_most_frequent(
        word_table.where(octet_length("word") <= _BROADCAST_WORD_BYTES),
        BROADCAST_WORDS.get(spark),
    )
    frequent = frequent.sort_by([("count", "descending"), ("word", "ascending")])
    is_first = ~pd.Index(_hash_words(frequent["word"].combine_chunks())).duplicated()
    words, ids = (
        frequent[name].combine_chunks().filter(is_first) for name in ("word", "ids")
    )
    ids = Lists.from_arrow(ids)
    broadcast = spark.sparkContext.broadcast
    downcast_ids = ids.values.astype(np.min_scalar_type(ids.values.max(initial=0)))
    return broadcast(words), broadcast((downcast_ids, ids.offsets.astype(np.int32)))


def encode(docs: DataFrame, tokenizer: WordTokenizer) -> DataFrame:
    """Return ``(doc_id, ids)`` for every row, equivalent to tokenizing the whole text without adding special tokens.

    No truncation or padding is applied. Null, empty and blank texts produce no ids, and duplicate rows are preserved.
    """
    doc_words = docs.select(
        col("doc_id").cast("bigint"),
        *row_key(),
        split_words(sanitized_text()).alias("words"),
    )
    path = scratch_path(docs.sparkSession, "rare-ids")
    with scratch_scope(docs.sparkSession):
        word_table = build_word_table(docs, tokenizer)
        frequent, frequent_ids = _broadcast_frequent_words(word_table)
        rare = doc_words.drop("doc_id").mapInArrow(
            partial(_extract_rare_words, frequent), _RARE_WORD_SCHEMA
        )
        sorted_ids = sort_array(collect_set(struct("position", "ids")))["ids"].alias(
            "rare_ids"
        )
        rare_ids = write_table(
            lookup(rare, word_table, ["word"], uses="count")
            .groupBy(*ROW_KEY)
            .agg(sorted_ids),
            path,
        )
    # The join with the rare words' ids carries one index per word (``outline``) instead of the full text.
    return (
        doc_words.mapInArrow(
            partial(_add_word_indices, frequent),
            f"doc_id bigint, {ROW_KEY_SCHEMA}, outline array<int>",
        )
        .join(rare_ids, ROW_KEY, "left")
        .select(
            "doc_id",
            _assemble_token_ids(col("outline"), col("rare_ids"), frequent_ids).alias(
                "ids"
            ),
        )
    )


def decode(encoded: DataFrame, tokenizer: WordTokenizer) -> DataFrame:
    """Replace ``ids`` with ``text``: their pieces, including special tokens, joined by spaces.

    Null and unknown ids are skipped, and null or empty lists decode to an empty string. The ``(id, piece)`` table has
    only one row per vocabulary entry, so it is broadcast and looked up within each task. This preserves token order
    and avoids exploding to one row per token.
    """
    vocabulary = tokenizer.load().get_vocab()
    pieces = pa.record_batch(
        {"id": pa.array(vocabulary.values(), pa.int32()), "piece": list(vocabulary)}
    )
    pieces = encoded.sparkSession.sparkContext.broadcast(pieces)

    def decode_ids(ids: pa.Array) -> pa.Array:
        piece_indices = pc.index_in(ids.flatten(), pieces.value["id"])
        id_offsets = sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        piece_offsets = sizes_to_offsets(
            piece_indices.is_valid().to_numpy(zero_copy_only=False)
        )[id_offsets]
        piece_lists = pa.ListArray.from_arrays(
            piece_offsets, pieces.value["piece"].take(piece_indices.drop_null())
        )
        return pc.binary_join(piece_lists, " ")

    return encoded.withColumn("text", arrow_udf(decode_ids, "string")("ids")).drop(
        "ids"
    )
