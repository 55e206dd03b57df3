-- uses: numbered_candles
SELECT * EXCLUDE (first_seq), candle_no = max(candle_no) OVER (PARTITION BY symbol) AS is_partial
FROM numbered_candles
