-- uses: split_adjusted_ohlcv
SELECT * EXCLUDE (factor),
       (close - lag(close) OVER w) / nullif(lag(close) OVER w, 0) * 100 AS daily_return_pct
FROM split_adjusted_ohlcv
WHERE date BETWEEN DATE '2025-01-02' AND DATE '2025-12-31'
WINDOW w AS (PARTITION BY symbol ORDER BY date)
