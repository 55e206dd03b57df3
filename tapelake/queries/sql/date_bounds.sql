-- uses: silver_prices
SELECT symbol, min(date) AS first_date, max(date) AS last_date
FROM (
    SELECT act_symbol AS symbol, date FROM ohlcv
    UNION ALL SELECT symbol, date FROM silver_prices WHERE quality_score = 1
)
WHERE symbol IS NOT NULL AND date IS NOT NULL
GROUP BY symbol
