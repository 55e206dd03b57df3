-- uses: bronze_prices, bronze_digest, silver_prices, silver_news, silver_digest, gold_daily_kpis
SELECT layer, table_name,
       CASE table_name WHEN 'stock_prices' THEN 'structured' WHEN 'news' THEN 'unstructured'
                       WHEN 'news_combined' THEN 'hybrid' ELSE 'aggregated' END AS data_type,
       count(*) AS row_count, avg(score) AS quality_score
FROM (
    SELECT 'bronze' AS layer, 'stock_prices' AS table_name, 1::DOUBLE AS score FROM bronze_prices
    UNION ALL SELECT 'bronze', 'news', 1 FROM headlines
    UNION ALL SELECT 'bronze', 'news_combined', 1 FROM bronze_digest
    UNION ALL SELECT 'silver', 'stock_prices', quality_score FROM silver_prices
    UNION ALL SELECT 'silver', 'news', quality_score FROM silver_news
    UNION ALL SELECT 'silver', 'news_combined', quality_score FROM silver_digest
    UNION ALL SELECT 'gold', 'daily_market_kpis', (close IS NOT NULL)::INTEGER FROM gold_daily_kpis
)
GROUP BY layer, table_name
