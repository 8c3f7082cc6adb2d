"""Tests for reading and writing training data. All chats, images and corrupt files are synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import count

from basketloom.cli import main
from basketloom.jobs.training_data import read_examples
from basketloom.sources import datasets
from basketloom.sources.images import read_images
from tests import brute_force, made_up
from tests.comparing import assert_rows_equal, collect_sorted_rows
from tests.made_up import make_dataset_file, message


def write_files(base_dir, files) -> str:
    for path, content in files:
        (base_dir / path).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / path).write_bytes(content)
    return str(base_dir)


def test_reads_images_recursively_including_empty_files(spark, tmp_path):
    files = made_up.edge_case_images() + [
        ("a=1/50% é+#?.png", b""),
        ("a=1/100% é+#?.png", made_up.edge_case_images()[0][1]),
    ]
    names = (
        "p/_DSC0001.png",
        "p/.b.png",
        "_raw/c.png",
        "p/shot 12:30.png",
        "1/2/3/4/deep.png.gz",
        "d.png._COPYING_",
    )
    files += [(name, made_up.edge_case_images()[3][1]) for name in names]
    expected = []
    for path, content in files:
        rows = brute_force.rgb_rows(content)
        image_fields = (
            (len(rows), len(rows[0]), b"".join(map(b"".join, rows)))
            if rows
            else (None, None, None)
        )
        expected.append((path, rows is not None, *image_fields))
    assert_rows_equal(
        read_images(spark, write_files(tmp_path / "my pictures", files) + "/"), expected
    )


def test_resolves_dataset_fields_by_name_and_reports_corrupt_files(spark, tmp_path):
    examples = [
        ([message("user", f"turn {i}")], [(b"bytes", "a.png")]) for i in range(4)
    ] + [(None, None)]
    block = {"index": 1, "text": "Hi", "type": "text"}
    reordered_row = {
        "extra": 1,
        "images": [{"path": "b.png", "bytes": b"x"}],
        "messages": [{"content": [block], "role": "user"}],
    }
    train_files = {
        "whole.arrow": make_dataset_file(examples),
        "cut.arrow": make_dataset_file(examples)[:-20],
        "empty.arrow": b"",
        "none.arrow": make_dataset_file([]),
        "state.json": b"{}",
    }
    split_dirs = {
        "train": write_files(tmp_path / "train", train_files.items()),
        "eval": write_files(
            tmp_path / "eval",
            [
                (
                    "deep/other.arrow",
                    made_up.to_arrow_stream(pa.Table.from_pylist([reordered_row])),
                )
            ],
        ),
    }
    expected = [
        ("whole.arrow", "train", row_no, *example)
        for row_no, example in enumerate(examples)
    ]
    expected.append(
        ("deep/other.arrow", "eval", 0, [message("user", "Hi")], [(b"x", "b.png")])
    )
    assert_rows_equal(read_examples(spark, split_dirs, str(tmp_path / "out")), expected)
    error_rows = collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "out" / "unreadable"))
    )
    assert [row[:2] for row in error_rows] == [
        ("train", "cut.arrow"),
        ("train", "empty.arrow"),
        ("train", "state.json"),
    ]


def test_reads_dataset_files_of_any_name_and_size_unless_excluded_by_glob(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(datasets, "_HELD_BYTES", 100)
    content = make_dataset_file([(None, None)] * 3)
    names = ["C.ARROW", "_d.arrow", "a.arrow", "b.arrows"]
    split_dirs = {
        "train": write_files(
            tmp_path,
            [(name, content) for name in names] + [("cut.arrow", content[:-20])],
        )
    }

    def count_rows_and_errors(pattern: str) -> list[tuple]:
        records_df = datasets.read_datasets(spark, split_dirs, pattern)
        return collect_sorted_rows(
            records_df.groupBy("path").agg(count("row_no"), count("error"))
        )

    assert count_rows_and_errors("*") == [
        *((name, 3, 0) for name in names),
        ("cut.arrow", 0, 1),
    ]
    assert [row[1:] for row in count_rows_and_errors("*.arrow")] == [
        (0, 1),
        (3, 0),
        (3, 0),
        (0, 1),
        (0, 1),
    ]


def test_empty_input_returns_no_rows_and_missing_directory_raises(spark, tmp_path):
    assert (
        collect_sorted_rows(read_images(spark, str(tmp_path)))
        == collect_sorted_rows(datasets.read_datasets(spark, {}))
        == []
    )
    with pytest.raises(FileNotFoundError):
        read_images(spark, str(tmp_path / "missing"))


@pytest.mark.usefixtures("as_if_large")
def test_collate_cli_writes_sorted_shard_partitions(spark, tmp_path):
    image_lists = [
        [(content, path), (b"ignored", None)]
        for path, content in made_up.edge_case_images()
    ] + [None, [], [None]]
    content = make_dataset_file(
        [
            (chat, images)
            for chat in made_up.edge_case_chats()
            for images in image_lists
        ],
        10,
    )
    input_dir = write_files(tmp_path / "in", [("data.arrow", content)])
    main(
        [
            "collate",
            "--split",
            f"train={input_dir}",
            "--split",
            f"eval={input_dir}",
            str(tmp_path / "out"),
            "--shards",
            "4",
        ]
    )

    examples = [
        (
            split,
            f"data.arrow#{row_no}",
            row["messages"],
            ((row["images"] or [None])[0] or {}).get("bytes"),
        )
        for split in ("train", "eval")
        for row_no, row in enumerate(pa.ipc.open_stream(content).read_all().to_pylist())
    ]
    batches_df = spark.read.parquet(str(tmp_path / "out" / "batches"))
    assert_rows_equal(
        batches_df.selectExpr("split", "shard", "* EXCEPT (split, shard)"),
        brute_force.collate_splits(examples),
        1e-6,
    )
    shard_dirs = list((tmp_path / "out" / "batches").glob("split=*/shard=*"))
    assert len(shard_dirs) == 8
    for shard_dir in shard_dirs:
        positions = [
            pos
            for part_file in sorted(shard_dir.glob("part-*"))
            for pos in pq.read_table(part_file)["shard_pos"].to_pylist()
        ]
        assert positions == list(range(25))
