-- uses: split_adjusted_ohlcv
SELECT symbol, date,
       (close / nullif(lag(close, 1) OVER w, 0) - 1) * 100 AS perf_1d,
       (close / nullif(lag(close, 5) OVER w, 0) - 1) * 100 AS perf_5d,
       (close / nullif(lag(close, 21) OVER w, 0) - 1) * 100 AS perf_1m,
       (close / nullif(lag(close, 63) OVER w, 0) - 1) * 100 AS perf_3m,
       (close / nullif(lag(close, 126) OVER w, 0) - 1) * 100 AS perf_6m,
       (close / nullif(lag(close, 252) OVER w, 0) - 1) * 100 AS perf_1y
FROM split_adjusted_ohlcv
WHERE close IS NOT NULL
WINDOW w AS (PARTITION BY symbol ORDER BY date)
