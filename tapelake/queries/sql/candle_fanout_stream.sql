-- uses: received_trades
SELECT unnest(['table', 'csv']) AS sink, *
FROM (
    SELECT symbol, time_bucket(INTERVAL 5 MINUTE, trade_time) AS bucket_start,
           first(price ORDER BY trade_time, seq, position) AS open,
           max(price) AS high, min(price) AS low,
           last(price ORDER BY trade_time, seq, position) AS close, sum(size) AS volume
    FROM received_trades
    GROUP BY symbol, bucket_start
)
