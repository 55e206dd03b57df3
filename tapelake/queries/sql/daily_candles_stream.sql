-- uses: received_trades
SELECT symbol, local_day AS date,
       first(price ORDER BY trade_time, seq, position) AS open,
       max(price) AS high, min(price) AS low,
       last(price ORDER BY trade_time, seq, position) AS close,
       sum(size) AS volume, close AS adj_close
FROM received_trades
GROUP BY symbol, local_day
