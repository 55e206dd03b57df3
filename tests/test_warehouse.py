"""Test warehouse jobs against an embedded database in the test JVM."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tapelake.errors import ConfigurationError
from tapelake.operators import profiles
from tapelake.sources.tables import WAREHOUSE_OHLCV, Table
from tapelake.sources.warehouse import Warehouse
from tests.builders import day, make_landing_df, table, values


@pytest.fixture
def exports(tmp_path) -> str:
    files = {
        "stocks/securities.csv": 'act_symbol,security_name,split_alias\nA,"Ré ""New"", Ltd",\n',
        "stocks/dividends.csv": "amount,act_symbol,ex_date\r\n0.5,A,2026-01-02\r\n",
        "stocks/stock_splits.csv": "act_symbol,ex_date,to_factor,for_factor\n",
        "rates/treasury.csv": "date,yield_pct\n2026-01-02,4.25\n",
        "rates/blank.csv": "",
    }
    for name, content in files.items():
        path = tmp_path / "exports" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content.encode())
    return str(tmp_path / "exports")


def test_parallel_read_returns_each_row_exactly_once(spark):
    warehouse = Warehouse.embedded(spark)
    dated_rows = [
        ("A'B", day(f"2026-01-{n:02d}"), 1.0, 2.0, 0.5, 0.1 * n, n)
        for n in range(1, 29)
    ]
    bars_df = make_landing_df("ohlcv", [*dated_rows, *dated_rows[:2], (None,) * 7])
    warehouse.replace(WAREHOUSE_OHLCV, bars_df)
    for partition_column in (None, "date", "volume"):
        result_df = warehouse.read(WAREHOUSE_OHLCV, partition_column)
        assert result_df.rdd.getNumPartitions() == warehouse.connections
        assert values(result_df) == values(bars_df)
    assert warehouse.read(WAREHOUSE_OHLCV, limit=5).count() == 5
    statement = (
        "SELECT count(*) AS n FROM bars WHERE act_symbol = :symbol AND date <= :until"
    )
    parameters = {"symbol": "A'B", "until": day("2026-01-03")}
    assert values(
        warehouse.query(statement, {"bars": WAREHOUSE_OHLCV}, parameters)
    ) == [5]


def test_load_is_rerun_when_task_retry_duplicates_rows(spark, monkeypatch):
    original_save = DataFrameWriter.save
    pending_retries = [True]

    def save_and_duplicate_once(writer, **options):
        original_save(writer, **options)
        if pending_retries and pending_retries.pop():
            original_save(writer, **{**options, "mode": "append"})

    monkeypatch.setattr(DataFrameWriter, "save", save_and_duplicate_once)
    warehouse = Warehouse.embedded(spark)
    warehouse.replace(WAREHOUSE_OHLCV, make_landing_df("ohlcv", [(None,) * 7] * 3))
    assert not pending_retries and warehouse.row_count(WAREHOUSE_OHLCV) == 3


def test_failed_load_preserves_existing_table(spark):
    warehouse = Warehouse.embedded(spark)
    bars_df = make_landing_df("ohlcv", [(None,) * 7] * 3)
    warehouse.replace(WAREHOUSE_OHLCV, bars_df)
    failing_df = bars_df.repartition(2).withColumn(
        "close", F.raise_error("lost task").cast("double")
    )
    with pytest.raises(PySparkException, match="lost task"):
        warehouse.replace(WAREHOUSE_OHLCV, failing_df)
    assert warehouse.row_count(WAREHOUSE_OHLCV) == 3


def test_rejects_sql_injection_in_table_name():
    with pytest.raises(ConfigurationError, match="cannot name"):
        Warehouse.name_of(Table("stocks", "ohlcv; DROP TABLE other", {}))


def test_requests_fall_back_to_default_symbol_and_symbol_as_name(spark):
    requests_df = table(
        "seq int, symbol string", enumerate([" a.b ", "A-B", None, "NEW"])
    )
    securities_df = make_landing_df(
        "securities", [("A.B", name, None) for name in ("beta", "Zeta", None)]
    )
    assert values(profiles.resolve_requests(requests_df, securities_df)) == [
        (0, "A.B", "Zeta"),
        (1, "ZIDX", "ZIDX"),
        (2, "ZIDX", "ZIDX"),
        (3, "NEW", "NEW"),
    ]
