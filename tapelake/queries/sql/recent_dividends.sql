SELECT act_symbol AS symbol,
       (row_number() OVER (
           PARTITION BY act_symbol ORDER BY ex_date DESC, amount DESC NULLS LAST
       ))::INTEGER AS position,
       ex_date, amount
FROM dividends
WHERE act_symbol IS NOT NULL AND ex_date IS NOT NULL
QUALIFY position <= 6
