-- uses: numbered_candles
SELECT symbol, timezone('America/New_York', timezone('UTC', bucket_start))::VARCHAR AS local_time,
       open, high, low, close, volume, close AS adj_close
FROM numbered_candles
QUALIFY row_number() OVER (PARTITION BY symbol, local_time ORDER BY candle_no DESC) = 1
