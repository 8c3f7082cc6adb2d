"""Crash recovery tests for stores, exports and streams that fail after writing data but before committing it."""

from contextlib import contextmanager
from dataclasses import replace
from datetime import datetime
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from basketloom.jobs import stores
from basketloom.jobs.backfill import backfill_years
from basketloom.jobs.stores import BasketStore, MatchStore
from basketloom.jobs.training_data import export_shards, read_exported_shards
from basketloom.operators.baskets.lines import prepare_lines
from basketloom.operators.similarity.measures import Jaccard
from basketloom.operators.similarity.search import CartMatcher
from basketloom.operators.similarity.sets import collect_sets
from basketloom.operators.training.collation import CollationConfig
from basketloom.plans.purchase_log import (
    MATCHES_SQL,
    WITH_BASKETS,
    basket_collection,
    load_valid_lines,
)
from basketloom.plans.upkeep import RESUME_YEAR_BACKFILL_SQL
from basketloom.sources import files
from basketloom.sources.keyed import KeyedTable
from basketloom.sources.purchases import stream_transactions
from basketloom.sources.tables import SCHEMAS, load_table
from basketloom.streaming.examples import ConversationStream, ImageStream
from basketloom.streaming.purchases import (
    CartMatchStream,
    ItemFrequencyStream,
    PurchaseIngest,
    SimilarityStream,
)
from basketloom.streaming.runner import Schedule, stream_table
from tests import brute_force, made_up
from tests.comparing import assert_matches_sql, assert_rows_equal, collect_sorted_rows

SCHEDULE = Schedule(state_partitions=2)


@contextmanager
def stopped(at: str = "_finished", recorded: bool = False):
    """Inject a failure before (or after, if `recorded`) writing a commit marker whose path contains `at`."""
    original_create_file = files.create_file

    def create_or_fail(spark, path, *content):
        if recorded or at not in path:
            original_create_file(spark, path, *content)
        if at in path:
            raise OSError("stopped by the test")

    with mock.patch.object(files, "create_file", create_or_fail), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def test_keyed_table_applies_upserts_and_deletes_across_compactions(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), ["key"], "key int, value string", merge_every=2
    )
    commits = [
        {1: "a", 2: "b", 9: None},
        {2: None, 3: "c"},
        {2: "again", 3: "d"},
        {1: None},
        {1: "e", 3: None},
        {},
    ]
    snapshots = [{}]
    for changes in commits:
        table.commit(
            spark.createDataFrame(list(changes.items()), "key int, value string"),
            deleted="value IS NULL",
        )
        snapshots.append(
            {key: value for key, value in (snapshots[-1] | changes).items() if value}
        )
    for version, expected in enumerate(snapshots):
        assert_rows_equal(table.read(version), expected.items())


def test_interrupted_merge_leaves_store_readable_and_can_be_retried(
    spark, awkward_tables, tmp_path
):
    lines_df = load_valid_lines(spark, awkward_tables)
    store = BasketStore(spark, str(tmp_path))
    is_late = F.year("loaded_at") == 2023
    store.merge(lines_df.where(~is_late))
    rows_before = collect_sorted_rows(store.table.read())
    with stopped():
        store.merge(lines_df.where(is_late))
    assert collect_sorted_rows(store.table.read()) == rows_before

    store.merge(lines_df.where(is_late))
    expected = [
        (*key, sorted(items), "unchanged", 0)
        for key, items in brute_force.baskets(awkward_tables).items()
    ]
    assert_rows_equal(store.report(store.merge(lines_df.where(is_late))), expected)


def test_incremental_merge_joins_only_neighbouring_baskets(spark, tmp_path):
    initial_lines = made_up.edge_case_purchases()
    new_lines = made_up.make_basket_lines(
        7000, 2024, ["bag", "item 3"]
    ) + made_up.make_basket_lines(3010, 2010, ["new a", "new b", "drift 9"])
    data_dir = made_up.write_tables(tmp_path, purchase_lines=initial_lines + new_lines)
    schema = SCHEMAS["purchase_lines"]
    initial_lines, new_lines = (
        prepare_lines(spark.createDataFrame(rows, schema), "drop")
        for rows in (initial_lines, new_lines)
    )
    store = MatchStore(spark, str(tmp_path / "store"), 0.5)
    joined_row_counts = []
    store.merge(initial_lines)

    def collect_sets_spy(df, *keys, **options):
        joined_row_counts.append(df.count())
        return collect_sets(df, *keys, **options)

    with mock.patch.object(stores, "collect_sets", collect_sets_spy):
        changes_df = store.report(store.merge(new_lines))
    assert 0 < sum(joined_row_counts) < initial_lines.count() / 3
    assert {row[-1] for row in collect_sorted_rows(changes_df)} == {
        "inserted",
        "updated",
        "deleted",
    }
    assert_matches_sql(store.pairs.read(), MATCHES_SQL, data_dir)
    assert store.pairs.changes(store.merge(new_lines)).isEmpty()


@contextmanager
def unreadable_but_for(store: Path, needed: dict[str, tuple[str, list[int]]]):
    """Temporarily zero the data pages, keeping footers, of Parquet files whose min/max excludes all `needed` values."""
    original_contents = {}
    for table, (column, values) in needed.items():
        part_files = list(store.glob(f"{table}/run-*/*.parquet"))
        for part_file in part_files:
            stored_values = pq.read_table(part_file)[column].to_pylist()
            if stored_values and not any(
                min(stored_values) <= value <= max(stored_values) for value in values
            ):
                original_contents[part_file] = content = part_file.read_bytes()
                data_size = len(content) - 12 - int.from_bytes(content[-8:-4], "little")
                part_file.write_bytes(
                    content[:4] + bytes(data_size) + content[4 + data_size :]
                )
        assert (
            sum(part_file in original_contents for part_file in part_files)
            > len(part_files) / 2
        )
    yield
    for part_file, content in original_contents.items():
        part_file.write_bytes(content)


@pytest.mark.usefixtures("as_if_large")
def test_incremental_merge_skips_unaffected_files_in_large_store(
    spark, configure, tmp_path
):
    # Bypass checksums, which the zeroed data would fail when Hadoop reads a footer.
    configure(
        {
            "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "fs.file.impl.disable.cache": "true",
        }
    )
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    item_expr = "explode(array('a' || (id div 2), 'b' || (id div 2))) AS item"
    initial_df = spark.range(12_000).selectExpr(
        "int(2020 + id % 2) AS year", "id", item_expr
    )
    new_df = spark.createDataFrame(
        [(2021, 701, "new"), (2022, 90_000, "a350")], initial_df.schema
    )
    store = MatchStore(spark, str(tmp_path), 0.5)
    store.merge(initial_df)

    keys = list(
        spark.sql("SELECT xxhash64('a350'), xxhash64('b350'), xxhash64('new')").first()
    )
    ids = [700, 701]
    needed = {
        "baskets": ("id", ids),
        "pairs-*": ("id1", ids),
        "mirror-*": ("id2", ids),
        "index-*/*": ("key", keys),
    }
    with unreadable_but_for(tmp_path, needed):
        store.merge(new_df)
    expected = [
        (2020, basket_id, 2021, basket_id + 1, 2 / 3 if basket_id == 700 else 1.0)
        for basket_id in range(0, 12_000, 2)
    ]
    assert_rows_equal(store.pairs.read(), [*expected, (2020, 700, 2022, 90_000, 0.5)])


@pytest.mark.usefixtures("as_if_large")
def test_backfill_keeps_committed_years_and_overwrites_partial_ones(
    spark, awkward_tables, tmp_path
):
    baskets = basket_collection(spark, awkward_tables)

    def run_backfill(**limits):
        return backfill_years(baskets, str(tmp_path), 0.5, **limits)

    assert run_backfill(max_jobs=1).isEmpty()
    run_backfill(years_per_job=12, max_jobs=1)
    committed_mtimes = get_file_mtimes(tmp_path)
    with stopped():
        run_backfill(years_per_job=5)
    with stopped(recorded=True):
        run_backfill(years_per_job=3)
    (tmp_path / "_finished" / "torn").write_text('{"settings": ')
    assert_matches_sql(
        run_backfill(years_per_job=20), RESUME_YEAR_BACKFILL_SQL, awkward_tables
    )

    final_mtimes = get_file_mtimes(tmp_path)
    assert all(
        final_mtimes[path] == mtime
        for path, mtime in committed_mtimes.items()
        if path.suffix == ".parquet"
    )
    parquet_df = spark.read.parquet(str(tmp_path)).select(
        "year1", "id1", "year2", "id2", "similarity"
    )
    assert_matches_sql(parquet_df, RESUME_YEAR_BACKFILL_SQL, awkward_tables)
    run_backfill()
    assert get_file_mtimes(tmp_path) == final_mtimes
    with pytest.raises(ValueError, match="other settings"):
        backfill_years(baskets, str(tmp_path), 0.6)


def test_resumed_export_matches_uninterrupted_run(
    spark, awkward_tables, vocabulary, tmp_path
):
    examples_df, images_df = (
        load_table(spark, awkward_tables, name)
        for name in ("chat_examples", "image_files")
    )
    collation_config = CollationConfig(vocabulary)

    def run_export(config=collation_config, **limits):
        return export_shards(examples_df, images_df, str(tmp_path), config, **limits)

    assert run_export(shards_per_job=2, max_jobs=1) is None
    with stopped():
        run_export(shards_per_job=3)
    with stopped(recorded=True):
        run_export(shards_per_job=3)
    with stopped("manifest"):
        run_export()
    manifest = collect_sorted_rows(run_export())
    final_mtimes = get_file_mtimes(tmp_path)
    exported_df = read_exported_shards(spark, str(tmp_path))
    assert_rows_equal(exported_df, brute_force.collate_examples(awkward_tables), 1e-6)
    for split, shard, count, *_ in manifest:
        parts = sorted(tmp_path.glob(f"shards/split={split}/shard={shard}/part-*"))
        assert [
            row["shard_pos"]
            for part in parts
            for row in pq.read_table(part).to_pylist()
        ] == list(range(count))
    assert [row[2] for row in manifest] == [1] * 4 + [19] * 4
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "shards")).select(exported_df.columns),
        collect_sorted_rows(exported_df),
    )
    assert (
        collect_sorted_rows(run_export()) == manifest
        and get_file_mtimes(tmp_path) == final_mtimes
    )
    with pytest.raises(ValueError, match="other settings"):
        run_export(replace(collation_config, batch_size=4))
    with pytest.raises(ValueError, match="other settings"):
        export_shards(
            examples_df.where("example_id != 9"),
            images_df,
            str(tmp_path),
            collation_config,
        )


class Landing:
    """Test harness that writes batches of one table to a landing directory and runs a streaming job over it."""

    def __init__(self, spark, base_dir: Path, table_name: str, job):
        self.spark = spark
        self.folder = base_dir / "landing"
        self.name = table_name
        self.job = job
        self.folder.mkdir()

    def deliver(self, rows: list[tuple]) -> "Landing":
        pq.write_table(
            made_up.make_arrow_table(self.name, rows),
            self.folder / f"{len(list(self.folder.iterdir()))}.parquet",
        )
        return self

    def run(self) -> None:
        self.job.start(
            stream_table(self.spark, str(self.folder), self.name), SCHEDULE
        ).awaitTermination()

    def run_with_stops(self, rows: list[tuple], at: str = "_finished") -> None:
        """Process `rows` in two batches, injecting a failure into each and then restarting.

        The first fails with its output partially written, the second before Spark commits the batch to its checkpoint.
        """
        for batch, recorded in ((rows[::2], False), (rows[1::2], True)):
            with stopped(at, recorded):
                self.deliver(batch).run()
            self.run()


def test_item_frequency_stream_recovers_from_failures(spark, awkward_tables, tmp_path):
    job = ItemFrequencyStream(spark, str(tmp_path / "out"))
    lines = made_up.edge_case_purchases()
    Landing(spark, tmp_path, "purchase_lines", job).run_with_stops(lines + lines[::3])
    assert_matches_sql(
        job.read(),
        f"{WITH_BASKETS} SELECT year, item, count(*) AS freq FROM items GROUP BY ALL",
        awkward_tables,
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_similarity_stream_recovers_from_failure_between_table_commits(
    spark, awkward_tables, tmp_path
):
    job = SimilarityStream(spark, str(tmp_path / "out"), 0.5)
    Landing(spark, tmp_path, "purchase_lines", job).run_with_stops(
        made_up.edge_case_purchases(), at="pairs-"
    )
    assert_matches_sql(job.read(), MATCHES_SQL, awkward_tables)


def test_cart_match_stream_deduplicates_carts_within_and_across_batches(
    spark, awkward_tables, tmp_path
):
    matcher = CartMatcher(
        basket_collection(spark, awkward_tables, apart=(), whole=True), Jaccard(0.5)
    )
    job = CartMatchStream(spark, str(tmp_path / "out"), matcher)
    carts = made_up.edge_case_tables()["open_carts"]
    baskets = brute_force.baskets(awkward_tables)
    expected = []
    Landing(spark, tmp_path, "open_carts", job).run_with_stops(
        [cart for cart in carts for _ in range(3)]
    )
    for cart_id, items in carts:
        scores = [
            (brute_force.jaccard(frozenset(items or []) - {None}, basket), *key)
            for key, basket in baskets.items()
        ]
        matches = [match for match in scores if match[0] >= 0.5]
        similarity, year, record_id = max(matches, default=(None, None, None))
        expected.append((cart_id, len(matches), year, record_id, similarity))
    assert_rows_equal(job.read(), expected)


def test_conversation_stream_handles_edits_duplicates_and_late_rows(spark, tmp_path):
    def make_entry(entry_id, chat_id, turn, text, day):
        """Build a synthetic chat log row for one turn."""
        return (
            entry_id,
            chat_id,
            turn,
            "user",
            text and [("text", text)],
            datetime(2024, 1, day),
        )

    first_batch = [
        make_entry(1, 1, 2, "edited", 9),
        make_entry(2, 1, 0, "tie lost", 1),
        make_entry(3, 2, 0, None, 1),
        make_entry(4, None, 0, "x", 1),
    ]
    second_batch = [
        make_entry(5, 1, 2, "late", 2),
        make_entry(6, 1, 0, "tie won", 1),
        first_batch[0],
        make_entry(7, 3, None, "x", 1),
    ]
    job = ConversationStream(spark, str(tmp_path / "out"))
    Landing(spark, tmp_path, "chat_log", job).run_with_stops(
        [row for pair in zip(first_batch, second_batch) for row in pair]
    )
    messages = [made_up.message("user", "tie won"), made_up.message("user", "edited")]
    assert_rows_equal(job.read(), [(1, 2, 2, messages), (2, 1, 0, [("user", None)])])


def test_image_stream_processes_each_file_exactly_once(spark, tmp_path):
    job = ImageStream(spark, str(tmp_path / "out"))
    images = made_up.edge_case_images()
    landing = Landing(spark, tmp_path, "image_files", job)
    for batch in (images[:4], images[4:], []):
        landing.deliver(batch).run()
    assert_rows_equal(
        job.read(),
        [(path, brute_force.pixel_values(content)) for path, content in images],
        1e-6,
    )


def test_purchase_ingest_routes_valid_and_invalid_lines_across_files_and_restarts(
    spark, tmp_path
):
    job = PurchaseIngest(spark, str(tmp_path / "out"))
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    csv_files = {
        "a.csv": "1,mug,1,1/1/2020,2\n\nC1,mug,1,1/1/2020,2\n",
        "b.csv": "01,mug,x,1/1/2020\n1,,1,1/1/2020\n2,mug\n",
    }
    for name, text in csv_files.items():
        (landing_dir / name).write_text(text)
        for query in job.start(
            stream_transactions(spark, str(landing_dir), files_per_batch=1)
        ):
            query.awaitTermination()
    assert_rows_equal(job.basket_totals(), [(2020, 1, 3, 1)])
    assert_rows_equal(
        job.quarantine().select("record_id", "file_name", "problem"),
        [("C1", "a.csv", "id"), ("2", "b.csv", "date")],
    )
    assert (tmp_path / "out" / "lines" / "year=2020").is_dir()
