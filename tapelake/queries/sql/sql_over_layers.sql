-- uses: silver_prices, silver_news, gold_daily_kpis
SELECT 'silver_stock' AS table_alias, count(*) AS row_count, min(date) AS first_date,
       max(date) AS last_date
FROM silver_prices
UNION ALL SELECT 'silver_news', count(*), min(date), max(date) FROM silver_news
UNION ALL SELECT 'gold_kpis', count(*), min(date), max(date) FROM gold_daily_kpis
