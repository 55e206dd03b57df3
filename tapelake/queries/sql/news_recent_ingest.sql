-- uses: forum_posts
WITH once AS (
    SELECT * FROM forum_posts
    QUALIFY id IS NULL OR row_number() OVER (PARTITION BY subject, id ORDER BY seq, position) = 1
)
SELECT DISTINCT date, news
FROM once
QUALIFY row_number() OVER (PARTITION BY subject ORDER BY created_utc DESC, seq, position) <= 1000
