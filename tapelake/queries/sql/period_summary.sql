-- uses: price_history
SELECT symbol, last(close ORDER BY date) AS last_close,
       if(first(close ORDER BY date) = 0, 0, (last_close / first(close ORDER BY date) - 1) * 100)
           AS change_pct,
       count(*) AS session_count
FROM price_history
GROUP BY symbol
