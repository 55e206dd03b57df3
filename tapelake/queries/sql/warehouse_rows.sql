-- Each warehouse table as the list of its rows' symbols.
SELECT schema_name, table_name, coalesce(symbols, []) AS symbols
FROM (
    SELECT 'stocks' AS schema_name, 'ohlcv' AS table_name, list(act_symbol) AS symbols FROM ohlcv
    UNION ALL SELECT 'stocks', 'stock_splits', list(act_symbol) FROM stock_splits
    UNION ALL SELECT 'stocks', 'dividends', list(act_symbol) FROM dividends
    UNION ALL SELECT 'stocks', 'securities', list(act_symbol) FROM securities
    UNION ALL SELECT 'options', 'option_chain', list(act_symbol) FROM option_chain
    UNION ALL SELECT 'earnings', 'earnings_calendar', list(act_symbol) FROM earnings_calendar
)
