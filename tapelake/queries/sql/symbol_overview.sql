-- uses: split_adjusted_ohlcv, recent_dividends, recent_earnings, latest_option_count
SELECT symbol,
       coalesce((SELECT min(security_name) FROM securities WHERE act_symbol = symbol), symbol)
           AS security_name,
       last_close, if(first_close = 0, 0, (last_close / first_close - 1) * 100) AS change_pct,
       session_count, ex_date AS dividend_date, amount AS dividend_amount, date AS earnings_date,
       coalesce(contract_count, 0) AS option_contracts
FROM (
    SELECT symbol, first(close ORDER BY date) AS first_close,
           last(close ORDER BY date) AS last_close, count(*) AS session_count
    FROM split_adjusted_ohlcv
    GROUP BY symbol
)
LEFT JOIN (SELECT * FROM recent_dividends WHERE position = 1) USING (symbol)
LEFT JOIN (SELECT * FROM recent_earnings WHERE position = 1) USING (symbol)
LEFT JOIN latest_option_count USING (symbol)
