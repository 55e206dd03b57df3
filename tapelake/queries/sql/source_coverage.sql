-- uses: symbol_mentions, bronze_prices, gold_daily_kpis, latest_option_count
SELECT symbol, source, min(date) AS first_date, max(date) AS last_date, count(*) AS row_count,
       (max(date) - min(date)) / 365.25 AS span_years
FROM (
    SELECT act_symbol AS symbol, 'bars' AS source, date FROM ohlcv
    UNION ALL SELECT act_symbol, 'earnings', date FROM earnings_calendar
    UNION ALL SELECT symbol, 'news', date FROM symbol_mentions
    UNION ALL SELECT symbol, 'bronze', date FROM bronze_prices
    UNION ALL SELECT symbol, 'gold', date FROM gold_daily_kpis
)
WHERE symbol IS NOT NULL
GROUP BY symbol, source
UNION ALL
SELECT symbol, 'options', NULL, NULL, contract_count, NULL
FROM latest_option_count
WHERE contract_count > 0
