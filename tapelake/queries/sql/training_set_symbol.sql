-- uses: split_adjusted_ohlcv, return_volatility, day_texts, daily_news_kpis
SELECT symbol, date, label, headline_text, coalesce(daily_return_pct, 0) AS daily_return_pct,
       coalesce(volatility_5d, 0) AS volatility_5d, news_count::INTEGER AS news_count,
       finance_news_ratio
FROM (
    SELECT symbol, date,
           CASE WHEN lead(open) OVER (PARTITION BY symbol ORDER BY date) > open
                THEN 1 ELSE 0 END AS label
    FROM split_adjusted_ohlcv
)
JOIN return_volatility USING (symbol, date)
JOIN day_texts USING (date)
JOIN daily_news_kpis USING (date)
