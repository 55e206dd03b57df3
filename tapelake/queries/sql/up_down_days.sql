-- uses: split_adjusted_ohlcv
SELECT symbol, date, step::INTEGER AS net_1d,
       (sum(step) OVER (w ROWS 4 PRECEDING))::INTEGER AS net_5d,
       (sum(step) OVER (w ROWS 20 PRECEDING))::INTEGER AS net_1m,
       (sum(step) OVER (w ROWS 62 PRECEDING))::INTEGER AS net_3m,
       (sum(step) OVER (w ROWS 125 PRECEDING))::INTEGER AS net_6m,
       (sum(step) OVER (w ROWS 251 PRECEDING))::INTEGER AS net_1y
FROM (
    SELECT symbol, date, sign(close - lag(close) OVER (PARTITION BY symbol ORDER BY date)) AS step
    FROM split_adjusted_ohlcv
    WHERE close IS NOT NULL
)
WINDOW w AS (PARTITION BY symbol ORDER BY date)
