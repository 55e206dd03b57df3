-- uses: requested_posts, dated_headlines
SELECT 'news_' || lower(subject) AS source_table, date, news, forum
FROM requested_posts AS post
WHERE NOT EXISTS (
    SELECT 1 FROM dated_headlines AS stored
    WHERE stored.source_table = 'news_' || lower(post.subject) AND stored.date >= post.request_day
)
QUALIFY row_number() OVER (
    PARTITION BY lower(subject), date, news ORDER BY subject, created_utc, seq, position
) = 1
