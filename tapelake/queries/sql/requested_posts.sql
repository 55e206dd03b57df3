-- uses: forum_posts
SELECT * FROM forum_posts
WHERE date = request_day
QUALIFY id IS NULL
     OR row_number() OVER (PARTITION BY subject, date, id ORDER BY created_utc, seq, position) = 1
