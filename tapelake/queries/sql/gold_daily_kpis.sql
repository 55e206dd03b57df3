-- uses: silver_prices, daily_news_kpis
-- Figures are rounded as decimals, so that a half always goes away from zero.
WITH moves AS (
    SELECT *,
           (close - lag(close) OVER w) / nullif(lag(close) OVER w, 0) * 100 AS move,
           stddev_samp(close) OVER (w ROWS 4 PRECEDING) AS deviation
    FROM silver_prices
    WHERE quality_score = 1 AND date IS NOT NULL
    WINDOW w AS (PARTITION BY symbol ORDER BY date)
)
SELECT symbol, date, open, high, low, close, volume,
       round(move::VARCHAR::DECIMAL(38, 20), 4)::DOUBLE AS daily_return_pct,
       round(deviation::VARCHAR::DECIMAL(38, 20), 4)::DOUBLE AS volatility_5d,
       coalesce(news_count, 0)::INTEGER AS news_count,
       round(coalesce(avg_headline_length, 0)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE
           AS avg_headline_length,
       round(coalesce(finance_news_ratio, 0)::VARCHAR::DECIMAL(38, 20), 4)::DOUBLE
           AS finance_news_ratio,
       CASE WHEN move > 0.1 THEN 'UP' WHEN move < -0.1 THEN 'DOWN' ELSE 'FLAT' END
           AS market_direction
FROM moves LEFT JOIN daily_news_kpis USING (date)
