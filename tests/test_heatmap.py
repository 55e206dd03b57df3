from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tapelake.errors import UnknownNameError
from tapelake.operators import heatmap, universe
from tapelake.operators.heatmap import select_views
from tapelake.queries import heatmap as queries
from tests.builders import make_closes_df, day, make_landing_df, table, values


def entries(*rows):
    return make_landing_df(
        "universe",
        [(group, None, symbol, None, *rest) for group, symbol, *rest in rows],
    )


def test_universe_validates_entries_and_keeps_first_duplicate(spark):
    universe_df = entries(
        ("g", "bad symbol", "Fuel", 1.0),
        ("g", "ELEVENCHARS", "Fuel", 1.0),
        ("g", None, "Fuel", 1.0),
        ("g", " brk-b\n", "Fuel", 0.0),
        ("g", "BRK-B", "Media", 9.0),
        ("g", "Z.1", None, float("nan")),
    )
    assert values(universe.ordered_members(universe_df)) == [
        ("g", "BRK-B", "g", "BRK-B", "Fuel", 1.0, 2),
        ("g", "Z.1", "g", "Z.1", "Autre", 1.0, 1),
    ]


def test_filters_by_group_and_view_and_rejects_unknown_names(spark, small_data):
    tiles_df = queries.market_carpet(spark, small_data, "broad", "rsi", "5D")
    assert set(values(tiles_df, "group_key", "measurement", "period")) == {
        ("broad", "rsi", "5D")
    }
    for query in (queries.universe_load, queries.market_carpet):
        with pytest.raises(UnknownNameError, match="nowhere"):
            query(spark, small_data, "nowhere")
    with pytest.raises(UnknownNameError, match="2W"):
        select_views("rsi", "2W")


def test_metrics_for_steadily_rising_and_falling_prices(spark):
    closes_df = make_closes_df(AAA=range(100, 130), BBB=range(200, 170, -1), ONE=[5])
    metrics_df = heatmap.compute_symbol_metrics(closes_df, select_views(period="5D"))
    assert values(
        metrics_df, "symbol", "measurement", "metric_value", "change_abs"
    ) == [
        ("AAA", "performance", pytest.approx(4.0323, abs=1e-4), 1.0),
        ("AAA", "rsi", 0.0, None),
        ("AAA", "up_down_days", 5.0, None),
        ("BBB", "performance", pytest.approx(-2.8409, abs=1e-4), -1.0),
        ("BBB", "rsi", 0.0, None),
        ("BBB", "up_down_days", -5.0, None),
        *[("ONE", measurement, None, None) for measurement in heatmap.MEASUREMENTS],
    ]


def test_blank_tiles_are_kept_only_for_groups_without_prices(spark):
    view = select_views("performance", "1D")
    metrics_df = heatmap.compute_symbol_metrics(
        make_closes_df(A=[4, 5], B=[1, 0.5], ONE=[5]), view
    )
    members_df = universe.group_members(
        entries(
            ("busy", "A", "Fuel", 3.0),
            ("busy", "B", "Fuel", 0.01),
            ("busy", "GONE", "Fuel", 1.0),
            ("new", "ONE", "Fuel", 1.0),
            ("dormant", "GONE", "Fuel", 1.0),
        )
    )
    tiles_df = heatmap.build_all_tiles(members_df, metrics_df, view)
    assert values(
        tiles_df, "group_key", "symbol", "size_price", "size_market_cap", "label"
    ) == [
        ("busy", "A", 5.0, 3.0, "+25.00%"),
        ("busy", "B", 1.0, 0.1, "-50.00%"),
        ("dormant", "GONE", 1.0, 1.0, "—"),
    ]
    sectors_df = heatmap.build_sector_hierarchy(tiles_df).filter(
        "level = 'sector' AND size_mode = 'price'"
    )
    weighted_mean = (5 * 25 - 1 * 50) / (5 + 1)
    assert values(sectors_df) == [
        ("busy", "price", "Fuel", "", "sector", 5 + 1, weighted_mean)
    ]


def test_rsi_band_thresholds_tolerate_floating_point_error(spark):
    rsi_by_symbol = {"A": 70 - 1e-12, "B": 69.9, "C": 30 + 1e-12, "D": None}
    metrics_df = table(
        "symbol string, measurement string, period string, metric_value double",
        [(symbol, "rsi", "1D", value) for symbol, value in rsi_by_symbol.items()],
    )
    bands = values(
        heatmap.with_metric_bands(metrics_df),
        "symbol",
        "band",
        "scale_min",
        "scale_max",
    )
    assert bands == [
        ("A", "high", 30, 70),
        ("B", "middle", 30, 70),
        ("C", "low", 30, 70),
    ]


def test_historical_metrics_use_only_rows_in_lookback_window(spark):
    closes = [10.0 + (i * i) % 7 for i in range(70)]
    closes_df = make_closes_df("2024-01-01", A=closes, B=closes[:12])
    as_of_dates = [day("2024-02-01"), day("2024-03-05")]
    cols = ("symbol", "measurement", "period", "last_date", "metric_value")
    history_df = heatmap.compute_historical_metrics(
        closes_df, as_of_dates, lookback_days=20
    )
    for as_of in as_of_dates:
        lookback_df = closes_df.filter(
            F.col("date").between(as_of - timedelta(20), as_of)
        )
        expected_df = heatmap.compute_symbol_metrics(lookback_df).dropna(
            subset=["metric_value"]
        )
        assert values(history_df.filter(F.col("as_of") == as_of), *cols) == values(
            expected_df, *cols
        )


def test_heatmap_history_rejects_unknown_group_or_size_mode(spark, small_data):
    for options in ({"groups": ["broad", "unheard_of"]}, {"size_mode": "volume"}):
        with pytest.raises(UnknownNameError):
            queries.sector_heatmap_history(spark, small_data, **options)
