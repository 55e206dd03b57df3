-- uses: splits_dedupe, warehouse_sessions
WITH priced AS (
    SELECT symbol, date, close, lead(date) OVER w AS next_date, lead(close) OVER w AS next_close
    FROM warehouse_sessions
    WHERE close IS NOT NULL
    WINDOW w AS (PARTITION BY symbol ORDER BY date)
)
SELECT split.symbol, ratio, ex_date,
       CASE WHEN close > 0 AND next_close > 0 AND abs(close / next_close - ratio) / ratio < 0.08
            THEN next_date ELSE coalesce(date, ex_date) END AS effective_date
FROM splits_dedupe AS split
ASOF LEFT JOIN priced ON split.symbol = priced.symbol AND split.ex_date <= priced.date
