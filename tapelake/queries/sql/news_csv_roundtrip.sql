SELECT seq, nullif(date, '') AS date, nullif(news, '') AS news, nullif(forum, '') AS forum
FROM (
    SELECT * FROM headlines QUALIFY row_number() OVER (PARTITION BY date, news ORDER BY seq) = 1
)
