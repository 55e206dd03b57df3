-- uses: received_trades
SELECT symbol, minute_start AS bucket_start,
       first(price ORDER BY trade_time, seq, position) FILTER (timely) AS open,
       max(price) FILTER (timely) AS high, min(price) FILTER (timely) AS low,
       last(price ORDER BY trade_time, seq, position) FILTER (timely) AS close,
       sum(size) FILTER (timely) AS volume,
       count(*) FILTER (timely) AS trade_count, count(*) FILTER (NOT timely) AS rejected_count
FROM (
    SELECT *, received_at BETWEEN trade_time - INTERVAL 1 MINUTE
                              AND trade_time + INTERVAL 15 MINUTE AS timely
    FROM received_trades
)
GROUP BY symbol, minute_start
