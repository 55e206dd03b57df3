-- uses: requested_posts
SELECT date, news, forum
FROM requested_posts
QUALIFY row_number() OVER (PARTITION BY date, news ORDER BY subject, created_utc, seq, position) = 1
