-- The feed's trades, each with the time at which its frame was received.
WITH frames AS (
    SELECT *, CASE WHEN json_valid(payload) THEN CAST(payload AS JSON) END AS document
    FROM trade_messages
),
elements AS (
    SELECT seq, symbol, received_at, unnest(json_extract(document, '$.data[*]')) AS element,
           generate_subscripts(json_extract(document, '$.data[*]'), 1) - 1 AS position
    FROM frames
    WHERE (document ->> 'type') = 'trade'
),
numbers AS (
    SELECT *,
           [CASE WHEN json_type(element -> field) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                 THEN CAST(element -> field AS DOUBLE) END
            FOR field IN ['p', 't', 'v']] AS n
    FROM elements
)
SELECT seq, position::INTEGER AS position, upper(symbol) AS symbol,
       epoch_ms(n[2]::BIGINT) AS trade_time, n[1] AS price, coalesce(n[3], 0) AS size,
       timezone('UTC', received_at) AS received_at,
       date_trunc('minute', trade_time) AS minute_start,
       timezone('America/New_York', timezone('UTC', trade_time))::DATE AS local_day
FROM numbers
WHERE n[1] IS NOT NULL AND n[2] = floor(n[2])
