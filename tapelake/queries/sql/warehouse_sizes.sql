-- uses: warehouse_rows
-- The exact figures, which the size estimates approximate.
SELECT table_name, len(symbols) AS row_estimate, list_unique(symbols)::BIGINT AS symbol_estimate
FROM (
    SELECT table_name, symbols FROM warehouse_rows
    UNION ALL SELECT 'all', flatten(list(symbols)) FROM warehouse_rows
)
