WITH latest AS (
    SELECT act_symbol AS symbol, max(date) AS latest_date
    FROM (
        SELECT act_symbol, date FROM option_chain UNION ALL SELECT act_symbol, NULL FROM securities
    )
    WHERE act_symbol IS NOT NULL
    GROUP BY act_symbol
)
SELECT symbol, latest_date, count(date) AS contract_count
FROM latest LEFT JOIN option_chain ON act_symbol = symbol AND date = latest_date
GROUP BY symbol, latest_date
