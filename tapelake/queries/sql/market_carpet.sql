-- uses: universe_load, symbol_metrics, periods
WITH tiles AS (
    SELECT * FROM universe_load JOIN symbol_metrics USING (symbol) WHERE metric_value IS NOT NULL
    UNION ALL BY NAME
    SELECT *, unnest(['performance', 'rsi', 'up_down_days']) AS measurement
    FROM universe_load, periods
    WHERE group_key NOT IN (SELECT group_key FROM universe_load JOIN symbol_metrics USING (symbol))
)
SELECT group_key, measurement, period, symbol, name, sector, metric_value, last_close,
       1::DOUBLE AS size_equal, greatest(coalesce(last_close, 1), 1) AS size_price,
       greatest(market_cap_b, 0.1) AS size_market_cap,
       coalesce(
           if(signbit(metric_value), '-', '+')
               || round(abs(metric_value)::VARCHAR::DECIMAL(38, 20), 2)
               || if(measurement = 'performance', '%', ''),
           '—') AS label
FROM tiles
