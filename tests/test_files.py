"""Tests for CSV and JSON file I/O. The malformed titles and files are synthetic."""

import gzip
import json
import random

import pytest

from tapelake.errors import MissingInputError, TapelakeError
from tapelake.operators import prices, reports, universe
from tapelake.sources import csv_files
from tapelake.sources.landing import Landing
from tests.builders import day, table, values


def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path):
    rng = random.Random(2)
    tokens = [
        '"',
        '""',
        ",",
        "\\",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "#",
        "é",
        "🚀",
        "a",
        "\0",
        "'",
    ]
    texts = ["".join(rng.choices(tokens, k=rng.randint(1, 6))) for _ in range(3000)]
    texts += [*tokens, "nan", "null", "\\N", "x" * 200_000, "", None]
    rows = [(text, seq, text) for seq, text in enumerate(texts)]
    path = str(tmp_path / "backup")
    schema = {"head": "string", "seq": "int", "tail": "string"}
    csv_files.csv_writer(table("head string, seq int, tail string", rows)).save(path)
    actual = values(csv_files.read_csv(spark, path, schema), "seq", "head", "tail")
    assert actual == [
        (seq, text or None, text or None) for seq, text in enumerate(texts)
    ]


def test_vendor_columns_are_resolved_from_each_file_header(spark, tmp_path):
    vendor_files = {
        "2026/01/2026-01-02.csv.gz": "ticker,volume,open,close,high,low,window_start,trades\n"
        "AAA,10,1,2,3,0.5,1767330000000000000,4\nAAA,99,9,9,9,9,1767330000000000000,4\n",
        "re sent+/2026-01-05.csv.gz": "window_start,low,high,close,open,volume,ticker\r\n"
        "1767589200000000000,4,7,6,5,20.9,AAA\r\nclose,high,low,open,window_start,volume,ticker",
    }
    for name, content in vendor_files.items():
        path = tmp_path / "day_aggs" / name
        path.parent.mkdir(parents=True)
        path.write_bytes(gzip.compress(content.encode()))
    bars_df = prices.bars_from_vendor_lines(
        Landing(spark, str(tmp_path)).read("day_aggs")
    )
    assert values(bars_df, "file_name", "date", *prices.OHLCV) == [
        ("2026-01-02.csv.gz", day("2026-01-02"), 1.0, 3.0, 0.5, 2.0, 10),
        ("2026-01-05.csv.gz", day("2026-01-05"), 5.0, 7.0, 4.0, 6.0, 20),
    ]


def test_missing_vendor_files_raise(spark, tmp_path):
    for input_dir in (tmp_path, tmp_path / "absent"):
        with pytest.raises(MissingInputError):
            csv_files.read_vendor_files(spark, str(input_dir))
    with pytest.raises(MissingInputError, match="day_aggs has not landed"):
        Landing(spark, str(tmp_path)).read("day_aggs")


def test_skips_empty_file_but_raises_on_missing_columns(spark, tmp_path):
    (tmp_path / "good one.csv").write_text(
        "date,open,high,low,close,volume\n2026-01-02,1,1,1,1,1"
    )
    (tmp_path / "empty.csv.gz").write_bytes(gzip.compress(b""))
    assert csv_files.read_legacy_prices(spark, str(tmp_path), "AAA").count() == 1
    (tmp_path / "headless.csv").write_text("2026-01-05,1,1,1,1,1\n")
    with pytest.raises(TapelakeError, match="headless.csv"):
        csv_files.read_legacy_prices(spark, str(tmp_path), "AAA")


@pytest.mark.parametrize(
    ("last_name", "multi_line"), [('a ""b"", c', False), ("two\nlines", True)]
)
def test_export_is_splittable_unless_multi_line(spark, tmp_path, last_name, multi_line):
    path = tmp_path / "names.csv"
    path.write_text("id,name\n" + f"0,{'x' * 100}\n" * 90_000 + f'1,"{last_name}"\n')
    df = csv_files.read_export(
        spark, str(path), {"id": "int", "name": "string"}, multi_line
    )
    assert (df.rdd.getNumPartitions() == 1) == multi_line
    assert df.count() == 90_001
    assert values(df.filter("id = 1"), "name") == [last_name.replace('""', '"')]


def test_quotes_in_unquoted_fields_do_not_truncate_row(spark, tmp_path):
    path = tmp_path / "disks.csv"
    path.write_text('a,b,c\n5" disk,"l1\nl2",3" disk\n')
    assert values(csv_files.read_export(spark, str(path))) == [
        ('5" disk', "l1\nl2", '3" disk')
    ]


@pytest.mark.parametrize(
    ("read", "cells"),
    [
        (csv_files.read_vendor_files, csv_files.VENDOR_COLUMNS),
        (csv_files.read_legacy_prices, csv_files.LEGACY_COLUMNS),
    ],
)
def test_unclosed_quote_does_not_corrupt_other_rows(spark, tmp_path, read, cells):
    lines = [f"S{i},1,1,1,1,1,1" for i in range(100)]
    lines[2] = 'S2,1,"1,1,1,1,1'
    content = "\n".join([",".join(cells), *lines]).encode()
    (tmp_path / "prices.csv.gz").write_bytes(gzip.compress(content))
    rows = values(read(spark, str(tmp_path)), "seq", cells[0], "low")
    assert [row[1:] for row in rows] == [
        (f"S{i}", None if i == 2 else "1") for i in range(100)
    ]


def test_line_order_is_preserved_across_input_splits(spark, tmp_path):
    lines = (f"{'x' * 100},1,1,1,1,{i}\n" for i in range(90_000))
    (tmp_path / "one.csv").write_text(
        "date,open,high,low,close,volume\n" + "".join(lines)
    )
    df = csv_files.read_legacy_prices(spark, str(tmp_path / "one.csv"), "AAA")
    assert df.rdd.getNumPartitions() > 1
    assert [int(volume) for _, volume in values(df, "seq", "volume")] == list(
        range(90_000)
    )


def test_legacy_prices_keep_adjusted_close_when_present(spark, tmp_path):
    (tmp_path / "with.csv").write_text(
        "Date,Open,High,Low,Close,Volume,Adj Close\n"
        "2016-07-01 16:00:00,1,2,n/a,2,12.7,1.5\n2016-07-01,9,9,9,9,9,9\nsoon,1,1,1,1,1,1\n"
    )
    (tmp_path / "without.csv").write_text(
        "Close,Date,Open,High,Low,Volume\n3,2016-07-05,inf,3,3,9007199254740993\n"
    )
    bars_df = prices.normalize_legacy_bars(
        csv_files.read_legacy_prices(spark, str(tmp_path), "AAA")
    )
    assert values(bars_df) == [
        ("AAA", day("2016-07-01"), 1.0, 2.0, None, 2.0, 12, 1.5),
        ("AAA", day("2016-07-05"), None, 3.0, 3.0, 3.0, 9007199254740993, 3.0),
    ]


def test_landing_reads_universe_from_nested_json(spark, tmp_path):
    entries = [
        {"symbol": " aaa ", "sector": "Fuel", "market_cap_b": 3},
        {"symbol": "AAA"},
    ]
    payload = {
        "groups": {
            "main": {"label": "Main", "symbols": entries},
            "empty": {"symbols": []},
        }
    }
    (tmp_path / "universe.json").write_text(json.dumps(payload, indent=2))
    universe_df = Landing(spark, str(tmp_path)).read("universe")
    assert values(universe.group_members(universe_df)) == [
        ("main", "AAA", "AAA", "Fuel", 3.0)
    ]
    assert values(universe.group_labels(universe_df)) == [
        ("empty", "empty"),
        ("main", "Main"),
    ]


def test_landing_reads_reports_from_json_files(spark, tmp_path):
    (tmp_path / "run_reports").mkdir()
    for name, body in {
        "a": '{\n"batch_id": "one"\n}',
        "b": '{"batch_id": "tw',
        "c": "",
    }.items():
        (tmp_path / "run_reports" / f"{name}.json").write_text(body)
    parsed_df = reports.parse_reports(Landing(spark, str(tmp_path)).read("run_reports"))
    assert values(parsed_df, "batch_id") == ["one"]
