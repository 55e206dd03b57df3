-- uses: numbered_candles
WITH finished AS (
    SELECT *,
           lead(first_seq) OVER (PARTITION BY symbol ORDER BY candle_no) AS finished_by,
           max(first_seq) FILTER (candle_no = 11) OVER (PARTITION BY symbol) AS stopped_by
    FROM numbered_candles
)
SELECT * EXCLUDE (first_seq, finished_by, stopped_by)
FROM finished
WHERE stopped_by IS NULL OR finished_by <= stopped_by
