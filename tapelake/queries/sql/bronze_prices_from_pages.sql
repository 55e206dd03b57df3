-- uses: page_elements
WITH bars AS (
    SELECT *,
           [CASE WHEN json_type(element -> field) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                 THEN CAST(element -> field AS DOUBLE) END
            FOR field IN ['t', 'o', 'h', 'l', 'c', 'v']] AS n
    FROM page_elements
    WHERE endpoint = 'bars' AND coalesce(status, 'OK') IN ('OK', 'DELAYED')
)
SELECT seq, position, upper(subject) AS symbol,
       CAST(epoch_ms(CAST(n[1] AS BIGINT)) AS DATE) AS date,
       n[2] AS open, n[3] AS high, n[4] AS low, n[5] AS close,
       TRY_CAST(trunc(n[6]) AS BIGINT) AS volume, n[5] AS adj_close
FROM bars
WHERE list_count(n) = 6 AND n[1] = floor(n[1])
