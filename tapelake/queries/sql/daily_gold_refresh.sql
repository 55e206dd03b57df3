-- uses: bars_upsert, news_append, finance_terms
WITH bronze_prices AS (SELECT 0 AS seq, * FROM bars_upsert),
headlines AS (SELECT row_number() OVER () AS seq, 'news' AS source_table, * FROM news_append),
dated_headlines AS (${dated_headlines}),
silver_news AS (${silver_news}),
daily_news_kpis AS (${daily_news_kpis}),
silver_prices AS (${silver_prices})
SELECT * FROM (${gold_daily_kpis})
