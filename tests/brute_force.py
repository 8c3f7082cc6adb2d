"""Brute-force reference implementations in plain Python, used to compute expected test results."""

import hashlib
import itertools
import math
import os
import re
import struct
import zlib
from collections import defaultdict
from functools import cache

import pyarrow.parquet as pq
import sentencepiece

TOKENIZER = sentencepiece.SentencePieceProcessor(
    model_file=os.environ["TOKENIZER_DIR"] + "/piece_bpe_32k.model"
)
SPECIAL_TOKENS = {"<unk>": 0, "<s>": 1, "</s>": 2, "<image>": 32000, "<pad>": 32001}


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def _parse_integer(text: str | None, bits: int) -> int | None:
    is_integer = re.fullmatch(r"\s*[+-]?[0-9]+\s*", text or "", re.ASCII)
    return (
        int(text)
        if is_integer and -(2 ** (bits - 1)) <= int(text) < 2 ** (bits - 1)
        else None
    )


def baskets(data_dir: str) -> dict[tuple[int, int], frozenset]:
    items_by_basket = defaultdict(frozenset)
    for line in read_table_rows(data_dir, "purchase_lines"):
        date_parts = f"{(line['date_text'] or '').split(' ')[0]}//".split("/")
        key = _parse_integer(date_parts[2], 32), _parse_integer(line["record_id"], 64)
        if None not in (*key, line["item"]):
            items_by_basket[key] |= {line["item"]}
    return dict(items_by_basket)


def jaccard(left: frozenset, right: frozenset) -> float:
    return len(left & right) / len(left | right)


def select_representatives(
    sets: dict[tuple, frozenset], threshold: float
) -> list[tuple]:
    representatives, rows = [], []
    for key in sorted(sets, key=lambda key: (-len(sets[key]), key)):
        representative = next(
            (
                other
                for other in representatives
                if jaccard(sets[key], sets[other]) >= threshold
            ),
            key,
        )
        if representative == key:
            representatives.append(key)
        rows.append((*key, *representative, jaccard(sets[key], sets[representative])))
    return rows


def render_chat(messages: list | None, gap: str = " " * 28) -> str:
    text = (
        f"A chat between a curious user and an artificial intelligence assistant. {gap}"
    )
    text += f"The assistant gives helpful, detailed, and polite answers to the user's questions. {gap}"
    for message in filter(None, messages or []):
        blocks = filter(None, message["content"] or [])
        body = "".join(
            {"text": block["text"] or "", "image": "<image>"}.get(block["type"], "")
            for block in blocks
        )
        text += (
            f"{gap}USER: {body}{gap} "
            if message["role"] == "user"
            else f"ASSISTANT: {body}{gap}</s>"
        )
    return text


def tokenize(text: str | None) -> list[int]:
    parts = re.split(f"({'|'.join(SPECIAL_TOKENS)})", text or "")
    return [1] + [
        token
        for part in parts
        for token in (
            [SPECIAL_TOKENS[part]] if part in SPECIAL_TOKENS else TOKENIZER.encode(part)
        )
    ]


def filter_text_ids(ids: list | None) -> list[int]:
    return [token for token in ids or [] if token is not None and 3 <= token < 32000]


def decode(ids: list | None) -> str:
    text = ""
    for index, (is_byte_run, run) in enumerate(
        itertools.groupby(filter_text_ids(ids), lambda token: token <= 258)
    ):
        if is_byte_run:
            escaped = bytes(token - 3 for token in run).decode(
                "utf-8", "surrogateescape"
            )
            text += re.sub("[\udc80-\udcff]", "�", escaped)
        else:
            pieces = "".join(map(TOKENIZER.id_to_piece, run))
            text += (pieces if index else pieces.removeprefix("▁")).replace("▁", " ")
    return text


@cache
def rgb_rows(content: bytes | None) -> list[list[bytes]] | None:
    """Decode a valid 8-bit PNG into rows of RGB pixels, following the PNG specification byte by byte."""
    if not content or not content.startswith(b"\x89PNG") or content[-8:-4] != b"IEND":
        return None
    chunks, offset = defaultdict(bytes), 8
    while offset < len(content):
        length, chunk_type = struct.unpack_from(">I4s", content, offset)
        chunks[chunk_type] += content[offset + 8 : offset + 8 + length]
        offset += 12 + length
    width, height, _, colour_type = struct.unpack_from(">IIBB", chunks[b"IHDR"])
    bytes_per_pixel = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}[colour_type]
    data = iter(zlib.decompress(chunks[b"IDAT"]))
    samples = defaultdict(int)
    for y in range(height):
        filter_type = next(data)
        for x in range(width * bytes_per_pixel):
            a, b, c = (
                samples[y, x - bytes_per_pixel],
                samples[y - 1, x],
                samples[y - 1, x - bytes_per_pixel],
            )
            distances = [abs(a + b - c - value) for value in (a, b, c)]
            paeth = (a, b, c)[distances.index(min(distances))]
            samples[y, x] = (
                next(data) + (0, a, b, (a + b) // 2, paeth)[filter_type]
            ) % 256

    def get_pixel(y: int, x: int) -> bytes:
        if colour_type == 3:
            return chunks[b"PLTE"][3 * samples[y, x] :][:3]
        return bytes(
            samples[y, x * bytes_per_pixel + (channel if bytes_per_pixel >= 3 else 0)]
            for channel in range(3)
        )

    return [[get_pixel(y, x) for x in range(width)] for y in range(height)]


def _catmull_rom(x: float) -> float:
    x = abs(x)
    return (
        1.5 * x**3 - 2.5 * x**2 + 1
        if x < 1
        else -0.5 * x**3 + 2.5 * x**2 - 4 * x + 2 if x < 2 else 0
    )


def resize_image(
    content: bytes | None, size: int = 16, smooth: bool = False
) -> list[float] | None:
    """Resize and centre-crop an image to a square, returning unrounded values in channel, row, column order."""
    rows = rgb_rows(content)
    if rows is None:
        return None

    def get_weights(length: int, output_index: int) -> dict[int, float]:
        scaled_length = size * length // min(len(rows), len(rows[0]))
        centre = (
            (output_index + (scaled_length - size) // 2 + 0.5) * length / scaled_length
        )
        if not smooth:
            return {math.floor(centre): 1}
        kernel = [
            _catmull_rom((source + 0.5 - centre) / max(length / scaled_length, 1))
            for source in range(length)
        ]
        return {
            source: weight / sum(kernel)
            for source, weight in enumerate(kernel)
            if weight
        }

    y_weights, x_weights = (
        [get_weights(length, i) for i in range(size)]
        for length in (len(rows), len(rows[0]))
    )
    return [
        min(
            255,
            max(
                0,
                sum(
                    a * b * rows[y][x][channel]
                    for y, a in row.items()
                    for x, b in column.items()
                ),
            ),
        )
        for channel, row, column in itertools.product(range(3), y_weights, x_weights)
    ]


@cache
def pixel_values(content: bytes | None) -> list[float] | None:
    samples = resize_image(content)
    mean, std = (0.48, 0.46, 0.41), (0.27, 0.26, 0.28)
    return samples and [
        (value / 255 - mean[i // 256]) / std[i // 256]
        for i, value in enumerate(samples)
    ]


def assign_shards(keys, num_shards: int, salt: str | None = "0:0:") -> list[list]:
    """Return the ordered keys of each shard. Keys are shuffled only if ``salt`` is set."""
    ordered = sorted(
        keys,
        key=lambda key: (
            salt and hashlib.md5(f"{salt}{key}".encode()).hexdigest(),
            key,
        ),
    )
    padded_keys = [
        ordered[i % len(ordered)]
        for i in range(num_shards * math.ceil(len(ordered) / num_shards))
    ]
    return [padded_keys[shard::num_shards] for shard in range(num_shards)]


def collate(texts: dict, num_shards: int, salt: str | None = "0:0:") -> list[tuple]:
    """Collate one split into ``(shard, shard_pos, key, batch_id, step, input_ids, attention_mask, labels)`` rows."""
    ids = {key: tokenize(text) for key, text in texts.items()}
    rows = []
    for shard, keys in enumerate(assign_shards(texts, num_shards, salt)):
        for shard_pos, key in enumerate(keys):
            pad_length = max(
                len(ids[batch_key]) for batch_key in keys[shard_pos // 8 * 8 :][:8]
            ) - len(ids[key])
            padded, mask = (
                ids[key] + [32001] * pad_length,
                [1] * len(ids[key]) + [0] * pad_length,
            )
            labels = [-100 if token == 32001 else token for token in padded]
            rows.append(
                (
                    shard,
                    shard_pos,
                    key,
                    shard_pos // 8,
                    shard_pos // 16,
                    padded,
                    mask,
                    labels,
                )
            )
    return rows


def collate_splits(examples: list[tuple]) -> list[tuple]:
    """Collate ``(split, key, messages, image content)`` examples into batches for four workers."""
    rows = []
    for split in {example[0] for example in examples}:
        split_examples = {
            key: (messages, image)
            for row_split, key, messages, image in examples
            if row_split == split
        }
        texts = {
            key: render_chat(messages) for key, (messages, _) in split_examples.items()
        }
        rows += [
            (split, *row, pixel_values(split_examples[row[2]][1]))
            for row in collate(texts, 4)
        ]
    return rows


def load_image_contents(data_dir: str) -> dict[str, bytes]:
    return {
        row["path"]: row["content"] for row in read_table_rows(data_dir, "image_files")
    }


def collate_examples(data_dir: str) -> list[tuple]:
    images_by_path = load_image_contents(data_dir)
    return collate_splits(
        [
            (
                row["split"],
                row["example_id"],
                row["messages"],
                images_by_path.get((row["images"] or [None])[0]),
            )
            for row in read_table_rows(data_dir, "chat_examples")
        ]
    )
