-- uses: split_adjusted_ohlcv
SELECT *,
       stddev_samp(daily_return_pct) OVER (PARTITION BY symbol ORDER BY date ROWS 4 PRECEDING)
           AS volatility_5d
FROM (
    SELECT symbol, date,
           (close - lag(close) OVER w) / nullif(lag(close) OVER w, 0) * 100 AS daily_return_pct
    FROM split_adjusted_ohlcv
    WINDOW w AS (PARTITION BY symbol ORDER BY date)
)
