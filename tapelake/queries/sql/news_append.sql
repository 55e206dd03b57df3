-- uses: news_history_ingest
SELECT date, news, forum, origin
FROM (
    SELECT date, news, forum, 'stored' AS origin, seq FROM headlines
    UNION ALL
    SELECT CAST(date AS VARCHAR), news, forum, 'incoming', NULL FROM news_history_ingest
)
QUALIFY row_number() OVER (PARTITION BY date, news ORDER BY origin DESC, seq) = 1
