-- uses: symbol_metrics, periods
SELECT symbol, measurement, period, metric_value,
       CASE WHEN measurement <> 'rsi' THEN ['down', 'flat', 'up'][sign(metric_value) + 2]
            WHEN metric_value >= 70 - 1e-9 THEN 'high'
            WHEN metric_value <= 30 + 1e-9 THEN 'low'
            ELSE 'middle' END AS band,
       CASE WHEN measurement = 'rsi' AND period = '1D' THEN 30
            WHEN measurement = 'up_down_days' THEN -n ELSE -scale_limit END::DOUBLE AS scale_min,
       CASE WHEN scale_min = 30 THEN 70 ELSE -scale_min END AS scale_max
FROM symbol_metrics JOIN periods USING (period)
WHERE metric_value IS NOT NULL
