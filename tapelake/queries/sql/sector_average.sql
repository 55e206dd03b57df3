-- uses: market_carpet
SELECT group_key, measurement, period, sector, count(*) AS symbol_count,
       avg(metric_value) AS avg_metric,
       (row_number() OVER (
           PARTITION BY group_key, measurement, period ORDER BY round(avg_metric, 6) DESC, sector
       ))::INTEGER AS position
FROM market_carpet
WHERE metric_value IS NOT NULL
GROUP BY group_key, measurement, period, sector
