-- uses: received_trades
-- Runs of trades that arrived one after another for the same minute.
WITH marked AS (
    SELECT *,
           minute_start IS DISTINCT FROM
               lag(minute_start) OVER (PARTITION BY symbol ORDER BY seq, position) AS starts
    FROM received_trades
),
numbered AS (
    SELECT *,
           count(*) FILTER (starts) OVER (PARTITION BY symbol ORDER BY seq, position) AS candle_no
    FROM marked
)
SELECT symbol, candle_no, minute_start AS bucket_start,
       first(price ORDER BY seq, position) AS open, max(price) AS high, min(price) AS low,
       last(price ORDER BY seq, position) AS close, sum(size) AS volume, min(seq) AS first_seq
FROM numbered
GROUP BY symbol, candle_no, minute_start
