-- uses: split_adjusted_ohlcv, universe_load, periods
-- Every day's panel is measured by itself, as if each symbol and day were a symbol of its own.
WITH lookback_panel AS (
    SELECT {'name': symbol, 'as_of': as_of} AS symbol, date, close
    FROM split_adjusted_ohlcv
    JOIN (SELECT last_day(range) AS as_of
          FROM range(DATE '2023-10-01', DATE '2026-07-01', INTERVAL 1 MONTH))
      ON date BETWEEN as_of - 400 AND as_of
    WHERE close IS NOT NULL
)
SELECT measured.symbol.as_of, group_key, measurement, period, sector,
       count(*) AS symbol_count, max(last_date) AS last_date, avg(metric_value) AS avg_metric,
       weighted_avg(metric_value, greatest(market_cap_b, 0.1)) AS weighted_metric
FROM (${symbol_metrics}) AS measured
JOIN universe_load ON universe_load.symbol = measured.symbol.name
WHERE metric_value IS NOT NULL
GROUP BY ALL
