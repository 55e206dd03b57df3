-- uses: requested_posts
WITH capped AS (
    SELECT * FROM requested_posts
    QUALIFY row_number() OVER (PARTITION BY subject, date ORDER BY created_utc, seq, position) <= 25
    ORDER BY date, subject, created_utc, seq, position
    LIMIT 1500
)
SELECT date, news, forum
FROM capped
QUALIFY row_number() OVER (PARTITION BY date, news ORDER BY subject, created_utc, seq, position) = 1
