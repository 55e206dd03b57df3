-- uses: split_adjusted_ohlcv
WITH spine AS (
    SELECT symbol,
           last_day(unnest(generate_series(
               date_trunc('month', min(date)), max(date), INTERVAL 1 MONTH
           ))) AS month_end
    FROM split_adjusted_ohlcv
    GROUP BY symbol, year(date)
)
SELECT spine.symbol, month_end, last(close ORDER BY date) FILTER (close IS NOT NULL) AS close,
       coalesce(sum(volume), 0) AS volume
FROM spine
LEFT JOIN split_adjusted_ohlcv AS bar ON bar.symbol = spine.symbol AND last_day(date) = month_end
GROUP BY spine.symbol, month_end
