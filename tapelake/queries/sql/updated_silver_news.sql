-- uses: news_append, finance_terms
WITH headlines AS (SELECT row_number() OVER () AS seq, 'news' AS source_table, * FROM news_append),
dated_headlines AS (${dated_headlines})
SELECT * FROM (${silver_news})
