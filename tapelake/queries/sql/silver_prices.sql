-- uses: bronze_prices
SELECT seq, symbol, date, open, high, low, close, volume, adj_close,
       close IS NULL AS is_null_price,
       (high < low OR close > high OR close < low) IS TRUE AS is_invalid_ohlc,
       CAST(NOT (is_null_price OR is_invalid_ohlc) AS DOUBLE) AS quality_score
FROM bronze_prices
QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY seq) = 1
