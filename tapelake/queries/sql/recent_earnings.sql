SELECT act_symbol AS symbol,
       (row_number() OVER (
           PARTITION BY act_symbol ORDER BY date DESC, moment NULLS LAST
       ))::INTEGER AS position,
       date, moment
FROM earnings_calendar
WHERE act_symbol IS NOT NULL AND date IS NOT NULL
QUALIFY position <= 8
