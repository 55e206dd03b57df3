-- The first warehouse bar of each symbol and day.
SELECT act_symbol AS symbol, date,
       CASE WHEN isfinite(open) THEN open END AS open,
       CASE WHEN isfinite(high) THEN high END AS high,
       CASE WHEN isfinite(low) THEN low END AS low,
       CASE WHEN isfinite(close) THEN close END AS close,
       volume
FROM ohlcv
WHERE act_symbol IS NOT NULL AND date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY act_symbol, date ORDER BY seq) = 1
