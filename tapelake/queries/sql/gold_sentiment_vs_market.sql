-- uses: gold_daily_kpis
SELECT symbol, date, 'market_return' AS series, coalesce(daily_return_pct, 0) AS value
FROM gold_daily_kpis
UNION ALL
SELECT symbol, date, 'sentiment_ma',
       avg(finance_news_ratio) OVER (PARTITION BY symbol ORDER BY date ROWS 4 PRECEDING)
FROM gold_daily_kpis
