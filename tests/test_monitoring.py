import json
from pathlib import Path

from tapelake.operators import reports
from tapelake.plans import bronze, monitoring, silver
from tapelake.sources.tables import (
    BRONZE_NEWS,
    GOLD_KPIS,
    METRICS_HISTORY,
    RUN_REPORTS,
    SILVER_NEWS,
)
from tests.builders import make_headlines_df, make_landing_df, values


def parse_report_bodies(**bodies):
    files = [(path, json.dumps(body)) for path, body in bodies.items()]
    return reports.parse_reports(make_landing_df("run_reports", files))


def make_table_metrics(
    layer: str, table_name: str, quality_score: float | None, rows: int = 1
) -> dict:
    return {
        "layer": layer,
        "table": table_name,
        "quality": {"quality_score": quality_score, "row_count": rows},
    }


def test_report_requires_non_empty_string_batch_id(spark):
    reports_df = parse_report_bodies(
        a={"batch_id": 7},
        b={"batch_id": ""},
        c=[{"batch_id": "in a list"}],
        d={"batch_id": "x", "layers": None},
        e={"batch_id": "x", "generated_at": "2030"},
        f={"batch_id": "y", "generated_at": "2026", "layers": [None, 3]},
    )
    assert values(
        reports.sort_newest_first(reports.deduplicate_reports(reports_df))
    ) == [("x", "d", "", 0, 2, False), ("y", "f", "2026", 2, 1, True)]


def test_layer_health_and_totals(spark):
    layers = [
        make_table_metrics("bronze", "news", 0.8, rows=5),
        make_table_metrics("bronze", "news", 0.8001, rows=6),
        make_table_metrics("silver", "news", None),
    ]
    reports_df = parse_report_bodies(a={"batch_id": "x", "layers": layers})
    assert values(reports.layer_health(reports_df)) == [
        ("x", True, False, True, 0, 5, 0)
    ]
    assert values(
        reports.layer_health(reports_df, gold_table_exists=False), "gold_ok"
    ) == [False]
    totals_df = reports.layer_totals(reports.flatten_metrics(reports_df))
    assert values(totals_df, "layer", "table_count", "avg_quality_score") == [
        ("bronze", 2, 0.8001),
        ("silver", 1, 0.0),
    ]


def test_report_keeps_latest_metrics_per_table_and_appends_history(lake):
    bronze.load_news_archive(
        lake, make_headlines_df(("2026-01-02", "Dated"), (None, "Undated"))
    )
    silver.build_news(lake)
    for batch_id in ("nightly 1", "nightly/2"):
        monitoring.record_metrics(
            lake.new_run(batch_id), {BRONZE_NEWS: 5, SILVER_NEWS: 6}
        )
        monitoring.record_metrics(
            lake.new_run(batch_id), {SILVER_NEWS: 7, GOLD_KPIS: 0}
        )
        monitoring.write_report(lake.new_run(batch_id))

    files = Path(lake.folder(RUN_REPORTS)).rglob("*.json")
    stored_reports = [json.loads(file.read_text()) for file in files]
    [report] = [
        report for report in stored_reports if report["batch_id"] == "nightly/2"
    ]
    assert [
        (item["layer"], item["latency_ms"], item["quality"])
        for item in report["layers"]
    ] == [
        ("bronze", 5, {"row_count": 2, "quality_score": 1}),
        ("gold", 0, {"row_count": 0, "quality_score": 0}),
        ("silver", 7, {"row_count": 2, "quality_score": 0.5}),
    ]
    assert report["summary"]["silver"]["avg_quality_score"] == 0.5
    assert (
        values(lake.read(METRICS_HISTORY), "batch_id")
        == ["nightly 1"] * 3 + ["nightly/2"] * 3
    )
    reports_df = reports.sort_newest_first(
        reports.parse_reports(monitoring.report_files(lake))
    )
    assert values(reports_df.filter("is_current"), "batch_id") == ["nightly/2"]
