from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tapelake.errors import EmptyResultError, MissingInputError
from tapelake.sources.lake import Lake
from tapelake.sources.tables import BRONZE, BY_DATE, Grain, Table
from tapelake.sources.views import run_sql
from tests.builders import day, parse_utc_timestamp, table, values
from tests.faults import crash_while_publishing

QUOTES = Table(
    BRONZE, "quotes", {"date": "date", "close": "double"}, ("date",), BY_DATE
)


def make_quotes_df(*quotes):
    return table(
        "date date, close double",
        [(date and day(date), close) for date, close in quotes],
    )


def list_data_files(lake: Lake) -> set[Path]:
    return set(Path(lake.folder(QUOTES)).rglob("*.parquet"))


def test_missing_table_raises_except_with_read_or_empty(lake):
    with pytest.raises(MissingInputError, match="bronze.quotes"):
        lake.read(QUOTES)
    assert lake.read_or_empty(QUOTES).dtypes == [("date", "date"), ("close", "double")]


def test_write_adds_run_lineage_columns(spark, tmp_path):
    lake = Lake(
        spark, str(tmp_path), "batch-7", parse_utc_timestamp("2026-01-02 03:04")
    )
    lake.replace(QUOTES, make_quotes_df(("2026-01-02", 1.0)), "vendor")
    assert lake.read(QUOTES).columns == ["date", "close"]
    assert values(lake.read(QUOTES, lineage=True)) == [
        (
            day("2026-01-02"),
            1.0,
            parse_utc_timestamp("2026-01-02 03:04"),
            "vendor",
            "batch-7",
            "bronze",
        )
    ]


def test_replace_can_read_from_target_table(lake):
    lake.replace(QUOTES, make_quotes_df(("2026-01-02", 1.0), (None, 2.0)))
    previous_df = lake.read(QUOTES)
    previous_dir = lake.folder(QUOTES)
    lake.replace(QUOTES, lake.read(QUOTES).withColumn("close", F.col("close") * 10))
    assert values(lake.read(QUOTES), "close") == [10.0, 20.0]
    assert values(previous_df, "close") == [1.0, 2.0]
    assert lake.superseded_folders(QUOTES) == [previous_dir]


def test_replace_preserves_table_on_write_failure_or_empty_result_error(lake):
    lake.replace(QUOTES, make_quotes_df(("2026-01-02", 1.0)))
    with pytest.raises(PySparkException):
        lake.replace(
            QUOTES, lake.read(QUOTES).withColumn("close", F.raise_error("lost task"))
        )
    with pytest.raises(EmptyResultError, match="nothing came"):
        lake.replace(QUOTES, make_quotes_df(), if_empty="nothing came")
    assert values(lake.read(QUOTES), "close") == [1.0]
    lake.replace(QUOTES, make_quotes_df())
    assert lake.read(QUOTES).isEmpty()


def test_upsert_rewrites_only_affected_partitions(lake):
    lake.upsert(
        QUOTES,
        make_quotes_df(("2026-01-02", 1.0), ("2026-02-02", 2.0), ("2026-02-03", 3.0)),
    )
    files_before = list_data_files(lake)
    incoming_df = make_quotes_df(("2026-02-03", 30.0), ("2026-03-02", 40.0))
    for _ in range(2):
        assert lake.new_run("second").upsert(QUOTES, incoming_df) == [
            "2026-02",
            "2026-03",
        ]
        assert values(lake.read(QUOTES, lineage=True), "close", "batch_id") == [
            (1.0, "first"),
            (2.0, "first"),
            (30.0, "second"),
            (40.0, "second"),
        ]
    assert [file.parent.name for file in files_before & list_data_files(lake)] == [
        "period=2026-01"
    ]


def test_empty_upsert_is_noop(lake):
    lake.upsert(QUOTES, make_quotes_df(("2026-01-02", 1.0)))
    files_before = list_data_files(lake)
    assert lake.upsert(QUOTES, make_quotes_df()) == []
    assert list_data_files(lake) == files_before


def test_replace_partitions_clears_expected_partition_with_no_incoming_rows(lake):
    lake.replace(
        QUOTES,
        make_quotes_df(("2026-01-02", 1.0), ("2026-02-02", 2.0), ("2026-03-02", 3.0)),
    )
    lake.replace_partitions(
        QUOTES, make_quotes_df(("2026-03-03", 4.0)), expected=["2026-02", "2026-03"]
    )
    assert values(lake.read(QUOTES), "close") == [1.0, 4.0]


def test_reopened_lake_keeps_original_partition_grain(spark, tmp_path):
    Lake(spark, str(tmp_path), grain=Grain.DAY).replace(
        QUOTES, make_quotes_df(("2026-01-02", 1.0))
    )
    reopened = Lake(spark, str(tmp_path), grain=Grain.YEAR)
    assert reopened.upsert(QUOTES, make_quotes_df(("2026-01-02", 2.0))) == [
        "2026-01-02"
    ]
    assert values(reopened.read(QUOTES), "close") == [2.0]


@pytest.mark.parametrize("moves_before_crash", [0, 1, 3, 5])
def test_upsert_is_atomic_when_publish_crashes(lake, moves_before_crash):
    lake.replace(
        QUOTES,
        make_quotes_df(("2026-01-02", 1.0), ("2026-01-05", 2.0), ("2026-02-02", 3.0)),
    )
    with crash_while_publishing(moves_before_crash), pytest.raises(
        OSError, match="died"
    ):
        lake.upsert(QUOTES, make_quotes_df(("2026-01-02", 10.0), ("2026-02-02", 30.0)))
    expected = [2.0, 10.0, 30.0] if moves_before_crash else [1.0, 2.0, 3.0]
    assert values(lake.new_run().read(QUOTES), "close") == expected


def test_recovery_from_partial_file_move_does_not_duplicate_rows(lake):
    lake.replace(QUOTES, make_quotes_df(("2026-01-02", 1.0)))
    partition_dir = Path(lake.folder(QUOTES), "period=2026-01")
    with crash_while_publishing(1), pytest.raises(OSError, match="died"):
        lake.append(QUOTES, make_quotes_df(("2026-01-05", 2.0)))
    [staged_file] = Path(lake.home(QUOTES), "changes").rglob("*.parquet")
    (partition_dir / staged_file.name).write_bytes(staged_file.read_bytes())
    assert values(lake.read(QUOTES), "close") == [1.0, 2.0]


def test_concurrent_readers_can_recover_same_pending_commit(lake):
    dates = [f"2026-{month:02d}-02" for month in range(1, 13)]
    lake.replace(QUOTES, make_quotes_df(*((date, 1.0) for date in dates)))
    with crash_while_publishing(1), pytest.raises(OSError, match="died"):
        lake.upsert(QUOTES, make_quotes_df(*((date, 2.0) for date in dates)))
    with ThreadPoolExecutor(6) as pool:
        assert all(pool.map(lake.exists, [QUOTES] * 6))
    assert values(lake.read(QUOTES), "close") == [2.0] * 12


def test_date_and_range_filters_prune_partitions(spark, lake):
    lake.replace(
        QUOTES,
        make_quotes_df(*((f"2026-0{month}-02", float(month)) for month in range(1, 5))),
    )
    for file in list_data_files(lake):
        if file.parent.name != "period=2026-02":
            file.write_text("Made unreadable for the test.")
    query = "SELECT close FROM quotes WHERE date = '2026-02-02'"
    assert values(run_sql(spark, query, {"quotes": lake.view(QUOTES)})) == [2.0]
    assert values(lake.view(QUOTES, day("2026-02-01"), day("2026-02-28")), "close") == [
        2.0
    ]
    assert values(lake.view(QUOTES, day("2026-02-03"), day("2026-02-28"))) == []


def test_run_sql_binds_parameters_and_leaves_no_temp_views(spark, lake):
    lake.replace(QUOTES, make_quotes_df(("2026-01-02", 1.0), ("2026-01-05", 2.0)))
    query = "SELECT close FROM mine WHERE close > :least"
    assert values(run_sql(spark, query, {"mine": lake.read(QUOTES)}, {"least": 1})) == [
        2.0
    ]
    assert not spark.catalog.tableExists("mine")
