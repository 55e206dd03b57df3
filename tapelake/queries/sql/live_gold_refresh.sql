-- uses: live_bars, daily_news_kpis
WITH bronze_prices AS (SELECT * FROM live_bars),
silver_prices AS (${silver_prices})
SELECT gold.* EXCLUDE (volume), is_live
FROM (${gold_daily_kpis}) AS gold JOIN live_bars USING (symbol, date)
