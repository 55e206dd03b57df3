-- uses: bronze_digest, day_titles, finance_terms
WITH unwrapped AS (
    SELECT date, place,
           regexp_replace(
               CASE WHEN title LIKE 'b''%' AND title LIKE '%''' THEN title[3:-2]
                    WHEN title LIKE 'b"%' AND title LIKE '%"' THEN title[3:-2]
                    WHEN title LIKE '"%' AND title LIKE '%"' THEN title[2:-2]
                    ELSE title END,
               '[\s\p{Z}\x0b\x85]+', ' ', 'g') AS clean
    FROM (
        SELECT date, unnest(titles) AS title, generate_subscripts(titles, 1) AS place
        FROM day_titles
    )
),
days AS (
    SELECT date, list(clean ORDER BY place) AS titles, count(*) AS headline_count,
           avg(length(clean)) AS avg_length,
           avg(CAST(regexp_matches(lower(clean), (SELECT pattern FROM finance_terms)) AS INTEGER))
               AS finance_ratio
    FROM unwrapped
    WHERE clean <> ''
    GROUP BY date
)
SELECT symbol, date, label, coalesce(days.titles, []) AS titles,
       CAST(coalesce(headline_count, 0) AS INTEGER) AS headline_count,
       coalesce(avg_length, 0) AS avg_length, coalesce(finance_ratio, 0) AS finance_ratio,
       CAST(days.titles IS NOT NULL AS DOUBLE) AS quality_score
FROM bronze_digest LEFT JOIN days USING (date)
