-- uses: return_volatility, daily_mentions
SELECT symbol, date, unnest(['market_return', 'sentiment_ma']) AS series,
       unnest([daily_return_pct, smoothed]) AS value
FROM (
    SELECT *,
           avg(coalesce(intensity, 0)) OVER (PARTITION BY symbol ORDER BY date ROWS 4 PRECEDING)
               AS smoothed
    FROM return_volatility LEFT JOIN daily_mentions USING (symbol, date)
    WHERE symbol <> 'ZIDX'
)
