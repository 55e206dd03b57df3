-- uses: dated_headlines
SELECT date, list(title ORDER BY first_seq)[:25] AS titles
FROM (
    SELECT date, title, min(seq) AS first_seq
    FROM dated_headlines
    WHERE date IS NOT NULL AND title NOT IN ('', 'nan')
    GROUP BY ALL
)
GROUP BY date
