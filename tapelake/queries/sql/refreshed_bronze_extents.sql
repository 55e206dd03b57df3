-- uses: vendor_lines, bronze_prices_fallback, news_history_ingest
SELECT table_name, count(*) AS row_count, min(date) AS first_date, max(date) AS last_date
FROM (
    SELECT 'day_aggs' AS table_name, bar_time::DATE AS date FROM vendor_lines
    UNION ALL SELECT 'stock_prices', date FROM bronze_prices_fallback
    UNION ALL SELECT 'news', date FROM news_history_ingest
    UNION ALL
    SELECT 'news_combined', date FROM bronze_prices_fallback
    WHERE date IN (SELECT date FROM news_history_ingest WHERE news <> 'nan')
    GROUP BY symbol, date
)
GROUP BY table_name
