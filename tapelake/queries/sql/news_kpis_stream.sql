-- uses: daily_news_kpis
SELECT * FROM daily_news_kpis
