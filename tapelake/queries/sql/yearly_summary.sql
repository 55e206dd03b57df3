-- uses: split_adjusted_ohlcv
SELECT symbol, year(date)::INTEGER AS year,
       CASE WHEN first(close ORDER BY date) = 0 THEN 0
            ELSE (last(close ORDER BY date) / first(close ORDER BY date) - 1) * 100
       END AS change_pct,
       max(high) AS high, min(low) AS low, avg(volume) AS avg_volume, count(*) AS session_count
FROM split_adjusted_ohlcv
GROUP BY symbol, year(date)
