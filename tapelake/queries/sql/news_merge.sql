SELECT seq, date, news, forum, source_table
FROM headlines
WHERE source_table = 'news' OR starts_with(source_table, 'news_')
QUALIFY row_number() OVER (PARTITION BY date, news ORDER BY source_table, seq) = 1
