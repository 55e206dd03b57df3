-- uses: warehouse_rows
SELECT schema_name, table_name, 'table' AS level, len(symbols) AS row_count FROM warehouse_rows
UNION ALL
SELECT schema_name, '', 'schema', sum(len(symbols))::BIGINT FROM warehouse_rows GROUP BY schema_name
UNION ALL
SELECT '', '', 'total', sum(len(symbols))::BIGINT FROM warehouse_rows
