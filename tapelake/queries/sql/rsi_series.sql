-- uses: split_adjusted_ohlcv
WITH moves AS (
    SELECT symbol, date, close - lag(close) OVER (PARTITION BY symbol ORDER BY date) AS move
    FROM split_adjusted_ohlcv
    WHERE close IS NOT NULL
),
sums AS (
    SELECT symbol, date, count(move) OVER w AS moves,
           sum(greatest(move, 0)) OVER w AS gain, sum(greatest(-move, 0)) OVER w AS loss
    FROM moves
    WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS 13 PRECEDING)
),
levels AS (
    SELECT symbol, date,
           CASE WHEN moves < 14 THEN NULL WHEN loss = 0 THEN 100
                ELSE 100 - 100 / (1 + gain / loss) END AS rsi
    FROM sums
)
SELECT *, rsi - lag(rsi, 5) OVER w AS change_5d, rsi - lag(rsi, 21) OVER w AS change_1m,
       rsi - lag(rsi, 63) OVER w AS change_3m, rsi - lag(rsi, 126) OVER w AS change_6m,
       rsi - lag(rsi, 252) OVER w AS change_1y
FROM levels
WINDOW w AS (PARTITION BY symbol ORDER BY date)
