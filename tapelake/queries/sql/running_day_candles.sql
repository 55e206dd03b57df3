-- uses: received_trades
WITH marked AS (
    SELECT *, row_number() OVER w AS line_no, local_day <> lag(local_day) OVER w AS rolls
    FROM received_trades
    WINDOW w AS (PARTITION BY symbol ORDER BY seq, position)
),
numbered AS (
    SELECT *, count(*) FILTER (rolls) OVER (PARTITION BY symbol ORDER BY line_no) AS run
    FROM marked
),
states AS (
    SELECT symbol, line_no, local_day AS date, first(price) OVER w AS open,
           max(price) OVER w AS high, min(price) OVER w AS low, price AS close,
           sum(size) OVER w AS volume, rolls, lead(line_no) OVER w IS NULL AS ends_run
    FROM numbered
    WINDOW w AS (PARTITION BY symbol, run ORDER BY line_no)
)
SELECT symbol, line_no, date, open, high, low, close, volume FROM states WHERE rolls IS NOT TRUE
UNION ALL
SELECT symbol, line_no + 1, date, open, high, low, close, volume FROM states WHERE ends_run
