-- uses: bronze_prices, daily_candles_stream
SELECT * FROM (
    SELECT *, false AS is_live FROM bronze_prices WHERE date IS NOT NULL
    UNION ALL BY NAME
    SELECT *, true AS is_live FROM daily_candles_stream
)
QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY is_live DESC, seq DESC) = 1
