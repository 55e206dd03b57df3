-- uses: gold_daily_kpis, silver_digest
SELECT symbol, date, label,
       array_to_string(
           [trim(title) FOR title IN titles IF lower(trim(title)) NOT IN ('', 'nan')], ' '
       ) AS headline_text,
       coalesce(daily_return_pct, 0) AS daily_return_pct,
       coalesce(volatility_5d, 0) AS volatility_5d, news_count, finance_news_ratio
FROM gold_daily_kpis JOIN silver_digest USING (symbol, date)
WHERE quality_score = 1 AND headline_text <> ''
