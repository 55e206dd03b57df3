-- uses: split_adjusted_ohlcv, universe_load
SELECT symbol, date, close, volume
FROM split_adjusted_ohlcv
WHERE symbol IN (SELECT symbol FROM universe_load)
  AND close IS NOT NULL AND date >= DATE '2026-07-01' - 400
