-- uses: page_elements
SELECT *, DATE '1970-01-01' + CAST(floor(created_utc / 86400) AS INTEGER) AS date
FROM (
    SELECT seq, position, subject, request_day, nullif(element ->> 'id', '') AS id,
           regexp_replace(element ->> 'title', '^[\s\p{Z}\x0b\x85]+|[\s\p{Z}\x0b\x85]+$', '', 'g')
               AS news,
           CASE WHEN json_type(element -> 'created_utc') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN CAST(element -> 'created_utc' AS DOUBLE) END AS created_utc,
           coalesce(element ->> 'forum', subject) AS forum
    FROM page_elements
    WHERE endpoint = 'posts'
)
WHERE news <> '' AND created_utc <> 0
