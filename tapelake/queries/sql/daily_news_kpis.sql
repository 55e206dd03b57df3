-- uses: silver_news
SELECT date, count(*) AS news_count, avg(headline_length) AS avg_headline_length,
       avg(CAST(has_finance_keyword AS INTEGER)) AS finance_news_ratio
FROM silver_news
WHERE date IS NOT NULL
GROUP BY date
