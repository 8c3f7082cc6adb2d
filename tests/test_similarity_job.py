"""End-to-end tests from purchase CSV files to the similarity report. All CSV data is synthetic."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from basketloom.cli import main
from basketloom.jobs.similarity_report import quarantine_lines, run_similarity_job
from basketloom.jobs.stores import MatchStore
from basketloom.plans.baskets import ITEM_FREQUENCIES_SQL
from basketloom.sources.purchases import read_transactions
from basketloom.sources.reports import read_report, write_pairs
from tests.comparing import assert_matches_sql, assert_rows_equal

BASKETS = {
    (1, 2019): "mug tray vase",
    (2, 2019): "mug vase clock",
    (10, 2020): "mug tray vase clock",
}
LINES = [
    f"{basket_id},{item},1,5/6/{year}  9:00:00 AM,2.5"
    for (basket_id, year), items in BASKETS.items()
    for item in items.split()
]
EXPECTED_REPORT = ["(1,10):0.75", "(2,10):0.75"]


def write_csv_folder(base_dir: Path, lines: list[str]) -> str:
    csv_dir = base_dir / "purchases"
    csv_dir.mkdir()
    for i in range(2):
        (csv_dir / f"shop{i}.csv").write_text(
            "".join(f"{line}\n" for line in lines[i::2]), encoding="utf-8"
        )
    return str(csv_dir)


def read_output_lines(output_dir: Path) -> list[str]:
    return [
        line
        for part in sorted(output_dir.glob("part-*"))
        for line in part.read_text().splitlines()
    ]


@pytest.mark.usefixtures("spark")
def test_cli_writes_similarity_report(tmp_path):
    main(
        [
            "similarity",
            write_csv_folder(tmp_path, LINES),
            str(tmp_path / "report"),
            "0.5",
        ]
    )
    assert read_output_lines(tmp_path / "report") == EXPECTED_REPORT


def test_cli_incremental_update_and_backfill_produce_same_matches(spark, tmp_path):
    input_dir = write_csv_folder(tmp_path, LINES)
    store_dir = str(tmp_path / "store")
    backfill_dir = str(tmp_path / "history")
    for file_name in ("shop0.csv", "shop1.csv"):
        main(["update-matches", f"{input_dir}/{file_name}", store_dir, "0.5"])
    main(["backfill", input_dir, backfill_dir, "0.5"])
    stored_df = MatchStore(spark, store_dir, 0.5).pairs.read()
    expected = [(2019, basket_id, 2020, 10, 0.75) for basket_id in (1, 2)]
    assert_rows_equal(stored_df, expected)
    assert_rows_equal(
        spark.read.parquet(backfill_dir).select(stored_df.columns), expected
    )


def test_cli_runs_built_in_query(spark, small_tables, tmp_path):
    main(["query", small_tables, str(tmp_path / "out"), "baskets.item_frequencies"])
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "out")), ITEM_FREQUENCIES_SQL, small_tables
    )


def test_cli_rejects_out_of_range_threshold(capsys):
    with pytest.raises(SystemExit):
        main(["similarity", "in", "out", "1.2"])
    assert "(0, 1]" in capsys.readouterr().err


@pytest.mark.parametrize(
    "invalid", ["receipt,article,units,sold on,price", "3,mug,1,2019-06-05,2.5"]
)
def test_invalid_lines_fail_job_unless_dropped(spark, tmp_path, invalid):
    input_dir = write_csv_folder(tmp_path, [*LINES, invalid])
    report_dir = tmp_path / "report"
    with pytest.raises(PySparkException, match="Invalid (id|date)"):
        run_similarity_job(spark, input_dir, str(report_dir), 0.5)
    assert not report_dir.exists()
    main(["similarity", input_dir, str(report_dir), "0.5", "--drop-invalid"])
    assert read_output_lines(report_dir) == EXPECTED_REPORT


def test_existing_output_is_not_overwritten(spark, tmp_path):
    input_dir = write_csv_folder(tmp_path, LINES)
    with pytest.raises(FileExistsError):
        run_similarity_job(spark, input_dir, str(tmp_path), 0.5)
    assert [path.name for path in tmp_path.iterdir()] == ["purchases"]


def test_report_is_sorted_across_files_and_splits(spark, configure, tmp_path):
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.files.maxPartitionBytes": 500,
        }
    )
    pairs_df = spark.range(1000).selectExpr(
        "id % 20 AS id1", "id div 20 AS id2", "0.5D AS similarity"
    )
    write_pairs(pairs_df, str(tmp_path / "report"))
    expected = [f"({id1},{id2}):0.5" for id1 in range(20) for id2 in range(50)]
    assert len(list((tmp_path / "report").glob("part-*"))) > 1
    assert read_output_lines(tmp_path / "report") == expected
    assert_rows_equal(
        read_report(spark, str(tmp_path / "report")), enumerate(expected, 1)
    )


def test_malformed_lines_retain_parseable_fields(spark, tmp_path):
    lines = ['1,"a, 7\\" É",2.5,1/1/2020,free', "", "  ", '2,""', " 3 , b ,4,d,5,extra"]
    expected = [
        ("1", 'a, 7" É', None, "1/1/2020", None),
        ("2", None, None, None, None),
        (" 3 ", " b ", 4, "d", 5.0),
    ]
    assert_rows_equal(
        read_transactions(spark, write_csv_folder(tmp_path, lines)), expected
    )


@pytest.mark.usefixtures("spark")
def test_cli_audits_each_file(tmp_path):
    main(
        [
            "audit",
            write_csv_folder(tmp_path, [LINES[0], "", "C1,,1", LINES[0] + ",x"]),
            str(tmp_path / "audit"),
        ]
    )
    assert read_output_lines(tmp_path / "audit")[1:] == [
        "shop0.csv,2,0,1,1,1,1,1",
        "shop1.csv,2,1,1,0,0,0,1",
    ]


def test_quarantine_writes_invalid_lines_unchanged_even_in_strict_mode(spark, tmp_path):
    lines_df = read_transactions(
        spark,
        write_csv_folder(tmp_path, [LINES[0], "C1,mug,-1,1/1/2020,2", "4,mug,1,,2"]),
    )
    with pytest.raises(ValueError, match="2 invalid"):
        quarantine_lines(lines_df, str(tmp_path / "quarantine"), strict=True)
    expected = [
        ("C1", "mug", -1, "1/1/2020", 2.0, "id"),
        ("4", "mug", 1, None, 2.0, "date"),
    ]
    assert_rows_equal(spark.read.parquet(str(tmp_path / "quarantine")), expected)
    assert (
        quarantine_lines(
            lines_df.where("record_id = '1'"), str(tmp_path / "clean"), strict=True
        ).count()
        == 1
    )
