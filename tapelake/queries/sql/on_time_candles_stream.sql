-- uses: received_trades
SELECT symbol, minute_start AS bucket_start,
       first(price ORDER BY trade_time, seq, position) FILTER (on_time) AS open,
       max(price) FILTER (on_time) AS high, min(price) FILTER (on_time) AS low,
       last(price ORDER BY trade_time, seq, position) FILTER (on_time) AS close,
       sum(size) FILTER (on_time) AS volume,
       count(*) FILTER (on_time) AS trade_count, count(*) FILTER (NOT on_time) AS late_count
FROM (SELECT *, received_at <= trade_time + INTERVAL 15 MINUTE AS on_time FROM received_trades)
GROUP BY symbol, minute_start
