"""Synthetic test data: purchases, chat turns, images and corrupt files."""

import itertools
import random
import struct
import zlib
from datetime import datetime, timezone
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

_TEXT = pa.string()
_INT = pa.int32()
_LONG = pa.int64()
_TIME = pa.timestamp("us", "UTC")
_CONTENT = pa.list_(pa.struct({"type": _TEXT, "text": _TEXT}))
_MESSAGES = pa.list_(pa.struct({"role": _TEXT, "content": _CONTENT}))
_SCHEMAS = {
    "purchase_lines": dict(
        record_id=_TEXT,
        item=_TEXT,
        quantity=_INT,
        date_text=_TEXT,
        price=pa.float64(),
        loaded_at=_TIME,
    ),
    "purchase_csv": dict(line_id=_LONG, file_name=_TEXT, line=_TEXT),
    "open_carts": dict(cart_id=_LONG, cart_items=pa.list_(_TEXT)),
    "pair_reviews": dict(
        review_id=_LONG,
        record_id1=_TEXT,
        year1=_INT,
        record_id2=_TEXT,
        year2=_INT,
        is_repeat=_INT,
    ),
    "orders": dict(o_orderkey=_LONG, o_orderdate=pa.timestamp("us")),
    "lineitem": dict(l_orderkey=_LONG, l_partkey=_LONG),
    "documents": dict(doc_id=_LONG, text=_TEXT),
    "conversations": dict(conv_id=_LONG, turn=_LONG, role=_TEXT, text=_TEXT),
    "chat_examples": dict(
        example_id=_LONG, split=_TEXT, messages=_MESSAGES, images=pa.list_(_TEXT)
    ),
    "chat_log": dict(
        entry_id=_LONG,
        chat_id=_LONG,
        turn=_INT,
        role=_TEXT,
        content=_CONTENT,
        written_at=_TIME,
    ),
    "image_files": dict(path=_TEXT, content=pa.binary()),
    "image_prompts": dict(
        prompt_id=_LONG, image_path=_TEXT, prompt=_TEXT, human_replies=pa.list_(_TEXT)
    ),
    "model_outputs": dict(
        output_id=_LONG, prompt_id=_LONG, model_name=_TEXT, token_ids=pa.list_(_INT)
    ),
}


def make_arrow_table(name: str, rows: list[tuple]) -> pa.Table:
    return pa.Table.from_struct_array(pa.array(rows, pa.struct(_SCHEMAS[name])))


def write_tables(data_dir: Path, **tables: list[tuple]) -> str:
    """Write every table to ``data_dir`` as Parquet. Tables that are not provided are written empty."""
    for name in _SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def make_basket_lines(
    record_id, year: int, items, load_year: int = 2020, quantity: int | None = 1
) -> list[tuple]:
    """Build the ``purchase_lines`` rows for one basket."""
    loaded_at = datetime(load_year, 6, 1, tzinfo=timezone.utc)
    return [
        (str(record_id), item, quantity, f"1/2/{year}  3:05:00 PM", 1.0, loaded_at)
        for item in items
    ]


def message(role: str | None, *blocks) -> tuple:
    """Build a chat message from content blocks, given as strings or ``(type, text)`` tuples."""
    return role, [
        ("text", block) if isinstance(block, str) else block for block in blocks
    ]


IMAGE_BLOCK = ("image", None)


def _apply_png_filters(pixels: np.ndarray, filters) -> bytes:
    padded = np.pad(pixels.astype(int), ((1, 0), (1, 0), (0, 0)))
    left, up, upper_left = neighbours = np.stack(
        [padded[1:, :-1], padded[:-1, 1:], padded[:-1, :-1]]
    )
    paeth = np.choose(
        np.abs(left + up - upper_left - neighbours).argmin(axis=0), neighbours
    )
    predictors = [0 * left, left, up, (left + up) // 2, paeth]
    row_filters = zip(range(len(pixels)), itertools.cycle(filters))
    return b"".join(
        bytes([filter_type])
        + (pixels[row] - predictors[filter_type][row]).astype(np.uint8).tobytes()
        for row, filter_type in row_filters
    )


def _pack_pixels(pixels: np.ndarray, depth: int) -> np.ndarray:
    if depth >= 8:
        return np.ascontiguousarray(pixels, f">u{depth // 8}").view(np.uint8)
    return np.packbits(
        np.unpackbits(pixels, axis=2)[:, :, -depth:].reshape(len(pixels), -1), axis=1
    )[:, :, None]


def png(
    pixels: np.ndarray,
    palette=None,
    filters=(0, 1, 2, 3, 4),
    interlaced=False,
    depth: int = 8,
) -> bytes:
    """Encode a ``(height, width, channels)`` array as PNG, cycling through ``filters`` row by row."""
    height, width, channels = pixels.shape
    passes = [pixels]
    for _ in range(3 * interlaced):
        passes[:1] = passes[0][::2, ::2], passes[0][::2, 1::2], passes[0][1::2]
    compressed = zlib.compress(
        b"".join(
            _apply_png_filters(_pack_pixels(subimage, depth), filters)
            for subimage in passes
            if subimage.size
        )
    )
    colour_type = 3 if palette is not None else {1: 0, 2: 4, 3: 2, 4: 6}[channels]
    chunks = [
        b"IHDR"
        + struct.pack(">IIBBBBB", width, height, depth, colour_type, 0, 0, interlaced)
    ]
    chunks += [] if palette is None else [b"PLTE" + palette.tobytes()]
    chunks += [b"IDAT" + compressed[:5], b"IDAT" + compressed[5:], b"IEND"]
    framed_chunks = (
        struct.pack(">I", len(chunk) - 4) + chunk + struct.pack(">I", zlib.crc32(chunk))
        for chunk in chunks
    )
    return b"\x89PNG\r\n\x1a\n" + b"".join(framed_chunks)


def convert_image(spark, content: bytes, file_format: str) -> bytes:
    """Re-encode an image in another format using the JVM's ImageIO."""
    java = spark._jvm.java
    image_io = spark._jvm.javax.imageio.ImageIO
    output_stream = java.io.ByteArrayOutputStream()
    assert image_io.write(
        image_io.read(java.io.ByteArrayInputStream(content)), file_format, output_stream
    )
    return bytes(output_stream.toByteArray())


def noise(*shape: int) -> np.ndarray:
    return np.random.default_rng(shape).integers(0, 256, shape, np.uint8)


def make_dataset_file(examples: list[tuple], batch_size: int = 2) -> bytes:
    """Serialize ``(messages, images)`` examples as an Arrow IPC stream."""
    example_type = pa.struct(
        {
            "messages": _MESSAGES,
            "images": pa.list_(pa.struct({"bytes": pa.binary(), "path": _TEXT})),
        }
    )
    return to_arrow_stream(
        pa.Table.from_struct_array(pa.array(examples, example_type)), batch_size
    )


def to_arrow_stream(table: pa.Table, batch_size: int = 2) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table, batch_size)
    return sink.getvalue().to_pybytes()


def edge_case_purchases(seed: int = 0) -> list[tuple]:
    """Generate purchase lines that cover edge cases.

    Includes a hot item, exact and near duplicates, ids reused every year, a series of gradually
    changing baskets and many malformed rows.
    """
    rng = random.Random(seed)
    catalog = [f"item {i}" for i in range(90)]
    lines = []
    for year, record_id in itertools.product((21, 2021, 2022, 2023), range(1, 31)):
        offset = rng.randrange(0, 80, 10)
        items = rng.sample(catalog[offset : offset + 6], rng.randint(1, 5)) + [
            "bag"
        ] * (rng.random() < 0.6)
        for item in items + items[: rng.randint(0, 1)]:
            is_late = year == 2023 or rng.random() < 0.1
            lines += make_basket_lines(
                record_id,
                year,
                [item],
                2023 if is_late else 2022,
                rng.choice([1, 1, 2, 7, 0, -3, None]),
            )
    # Small groups of duplicate baskets, each drawing from a few ids to cover every kind of cross-year id collision.
    for group, year in itertools.product(range(24), (2021, 2022, 2023)):
        for record_id in rng.sample(range(5), rng.choice([0, 1, 1, 2, 2, 5])):
            items = [
                f"own {group} a",
                f"own {group} b",
                f"own {group} {rng.choice('bbbc')}",
            ]
            lines += make_basket_lines(1000 + 10 * group + record_id, year, items)
    for record_id in range(25):
        lines += make_basket_lines(
            2000 + record_id, 2021, ["hot a", "hot b", "hot c", "bag"]
        )
        lines += make_basket_lines(
            2000 + record_id // 3, 2022 + record_id % 2, ["hot a", "hot b", "hot c"]
        )
        lines += make_basket_lines(
            3000 + record_id,
            2000 + record_id,
            [f"drift {record_id + i}" for i in range(12)],
        )
        lines += make_basket_lines(
            3100 + record_id,
            2022 + record_id % 2,
            [f"bulk {i}" for i in range(6 + record_id % 3)],
        )
        serials = [f"serial {record_id}/{i}" for i in range(record_id % 4)]
        lines += make_basket_lines(
            3200 + record_id // 2,
            2021 + record_id % 3,
            ["kit a", "kit b", "bag", *serials],
        )
    lines += (
        make_basket_lines(4000, 2021, catalog)
        + make_basket_lines(4001, 2022, catalog[:25])
        + make_basket_lines(4002, 2023, catalog[:7])
    )
    lines += make_basket_lines(
        2**63 - 1, 2021, ["", "x"], quantity=2**31 - 1
    ) * 2 + make_basket_lines(-(2**63), 2022, ["", None])
    lines += make_basket_lines("007", 2019, ["Café  Mug", "😀"]) + make_basket_lines(
        " +7\t", 2019, ["ｚ", " \t"]
    )
    lines += make_basket_lines(5000, 2019, [None])
    lines += make_basket_lines(
        5001,
        2020,
        [" CAFÉ mug", "mug café", "😀", "ｚ", "a b c d e", "a b c d", "a b c d e f"],
    )
    for record_id in ("C1", "", "1.0", "1e3", "12-B", "٣", str(2**63)):
        lines += make_basket_lines(record_id, 2021, ["bag"])
    loaded_at = lines[0][-1]
    dates = (
        None,
        "2021-02-01",
        " 1/2/2021",
        "1/2",
        "1/2/2021T3",
        "1/2/99999999999",
        "99/99/2019",
        "//+2019/x",
    )
    return (
        lines
        + [("6000", "bag", 1, date, None, loaded_at) for date in dates]
        + [(None,) * 5 + (loaded_at,)]
    )


def edge_case_images() -> list[tuple]:
    valid_png = png(noise(20, 31, 3))
    return [
        ("rgb.png", valid_png),
        ("copy.jpg", valid_png),
        ("tall/rgba.png", png(noise(53, 17, 4))),
        ("grey.png", png(noise(7, 9, 1))),
        ("grey alpha+.png", png(noise(16, 16, 2))),
        ("palette.png", png(noise(3, 40, 1), noise(256, 3))),
        ("dot.png", png(noise(1, 1, 3))),
        ("half.png", valid_png[: len(valid_png) // 2]),
        ("no end.png", valid_png[:-12]),
        ("empty.png", b""),
        ("page.png", b"<html>404</html>"),
    ]


def edge_case_chats() -> list[list | None]:
    return [
        [message("user", IMAGE_BLOCK, "What is this?"), message("assistant", "A mug.")],
        [
            message("system", "Be brief"),
            message("User", "Hi <pad> there</s>"),
            message(None, "茶器\r\n"),
        ],
        [
            None,
            ("user", None),
            message("assistant", None, ("text", None), ("audio", "x"), ("Image", None)),
        ],
        [message("user", IMAGE_BLOCK, IMAGE_BLOCK, "Two?")],
        [message("user", "Again " * 200, IMAGE_BLOCK)],
        [],
        None,
    ]


def edge_case_tables() -> dict[str, list[tuple]]:
    rng = random.Random(1)
    lines = edge_case_purchases()
    baskets: dict[tuple, list] = {}
    for record_id, item, _, date_text, _, _ in lines[:-9]:
        baskets.setdefault((record_id, int(date_text.split()[0][4:])), []).append(item)
    basket_keys = list(baskets)
    edge_case_keys = [("4000", 2021)] * 4 + [
        ("4001", 2022),
        ("7", 2019),
        (None, 2021),
        ("1", None),
        ("99999", 2021),
    ]
    pairs = [
        (key, rng.choice(basket_keys[max(0, i - 2) : i + 1]))
        for i, key in enumerate(basket_keys)
    ]
    pairs += [
        rng.sample(
            [
                rng.choice(edge_case_keys),
                rng.choice(basket_keys[:120] + edge_case_keys),
            ],
            2,
        )
        for _ in range(80)
    ]
    carts = [
        items[rng.randint(0, 1) :] + rng.choice([[], [None], ["never sold"]])
        for items in baskets.values()
    ]
    csv_lines = [
        "1,a,2,1/2/2021,3",
        '2,"a, \\"b\\"",x,1/2/2022 9:00,',
        "",
        " \t",
        "id,item,n,date,price",
        '3,"",1',
        "4,a,1,1/2/21,1,,",
    ]
    texts = [
        "a b c d e",
        "e\td\nc\r\nb  a a",
        "a b c d",
        "A b c d e",
        "a b c d e",
        " ",
        "",
        None,
        "<s>Hi<image>\n<PAD> <unk>",
    ]
    paths = (
        [path for path, _ in edge_case_images()] + ["rgb.png"] * 6 + ["RGB.PNG", None]
    )
    image_lists = [[path] for path in paths] + [
        None,
        [],
        [None, "rgb.png"],
        ["grey.png", "rgb.png"],
    ]
    chats = zip(
        range(-3, 72), itertools.cycle(edge_case_chats()), itertools.cycle(image_lists)
    )
    turns = [
        (0, "user", "Hi"),
        (0, "user", "Hi"),
        (2, "assistant", "Yo"),
        (2, None, "b"),
        (None, "user", None),
    ]
    replies = [["Hi.", "hi"], [None, " . "], None, [], ["no"]]
    prompts = zip(
        range(40),
        itertools.cycle(paths),
        itertools.cycle(texts),
        itertools.cycle(replies),
    )
    token_ids = [
        [15359, 2],
        [1, 28705, 15359, 28723],
        None,
        [],
        [None, -1, 32000, 40000, 2, 15359],
        [231, 187, 15359, 198, 172],
    ]
    outputs = list(
        zip(
            range(0, 150, 3),
            itertools.cycle([*range(7), 0, 0, None, 99]),
            itertools.cycle(["a", "b", None, "a", "a"]),
            itertools.cycle(token_ids),
        )
    )
    return {
        "purchase_lines": lines,
        "purchase_csv": [
            (line_id, f"{line_id % 2}.csv", line)
            for line_id, line in enumerate(csv_lines * 2)
        ],
        "open_carts": list(
            enumerate(carts[::2] + [None, [], [None], ["bag"], ["never sold"]])
        ),
        "pair_reviews": [
            (review_id, *key1, *key2, rng.choice([0, 1, 1, 2, None]))
            for review_id, (key1, key2) in enumerate(pairs)
        ],
        "orders": [
            (key, datetime(1995 + key % 3, 12, 31, 23) if key else None)
            for key in range(20)
        ],
        "lineitem": [
            (rng.randrange(22), rng.choice([1, 2, 3, 4, 2**40, None]))
            for _ in range(70)
        ],
        "documents": list(enumerate(texts * 2 + texts[:1] * 6)),
        "conversations": [
            (conv_id, *turn)
            for conv_id in range(28)
            for turn in turns[: 1 + conv_id % 5]
        ],
        "chat_examples": [
            (example_id, "eval" if example_id == 5 else "train", chat, images)
            for example_id, chat, images in chats
        ],
        "image_files": edge_case_images(),
        "image_prompts": list(prompts),
        "model_outputs": outputs + outputs[:5],
    }
