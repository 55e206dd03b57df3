-- uses: lookback_panel
SELECT symbol, min(date) AS first_date, max(date) AS last_date,
       first(close ORDER BY date) AS first_close, last(close ORDER BY date) AS last_close,
       count(*) AS session_count, last_close >= first_close AS is_up
FROM (
    SELECT * FROM lookback_panel
    QUALIFY date >= max(date) OVER (PARTITION BY symbol) - INTERVAL 12 MONTH
)
GROUP BY symbol
