-- uses: bronze_prices, bronze_prices_from_pages
SELECT symbol, date, open, high, low, close, volume, adj_close, origin
FROM (
    SELECT *, 'stored' AS origin FROM bronze_prices WHERE date IS NOT NULL
    UNION ALL BY NAME
    SELECT *, 'incoming' AS origin FROM bronze_prices_from_pages
)
QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY origin, seq DESC, position DESC) = 1
