-- uses: warehouse_rows, latest_option_count
WITH counts AS (
    SELECT symbol, table_name, count(*) AS all_rows
    FROM (SELECT table_name, unnest(symbols) AS symbol FROM warehouse_rows)
    GROUP BY symbol, table_name
)
SELECT symbol, table_name, schema_name,
       if(table_name = 'option_chain', contract_count, coalesce(all_rows, 0)) AS row_count,
       (sum(row_count) OVER (PARTITION BY symbol, schema_name))::BIGINT AS schema_rows
FROM (
    SELECT symbol, contract_count, table_name, schema_name
    FROM latest_option_count, warehouse_rows
    WHERE symbol IN (SELECT act_symbol FROM securities)
)
LEFT JOIN counts USING (symbol, table_name)
