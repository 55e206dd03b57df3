-- uses: bronze_prices, bronze_prices_from_pages
SELECT * EXCLUDE (preference)
FROM (
    SELECT symbol, date, open, high, low, close, volume, 'files' AS source, 1 AS preference
    FROM bronze_prices
    UNION ALL
    SELECT symbol, date, open, high, low, close, volume, 'pages', 2 FROM bronze_prices_from_pages
    UNION ALL
    SELECT act_symbol, date, open, high, low, close, volume, 'stored', 3
    FROM ohlcv WHERE act_symbol IS NOT NULL
)
QUALIFY preference = min(preference) OVER (PARTITION BY symbol)
