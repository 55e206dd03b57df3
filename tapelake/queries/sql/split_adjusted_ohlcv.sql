-- uses: split_effective_dates, warehouse_sessions
SELECT symbol, date, factor, open / factor AS open, high / factor AS high, low / factor AS low,
       close / factor AS close, volume * factor AS volume
FROM (
    SELECT *,
           (SELECT coalesce(product(ratio ORDER BY effective_date), 1)
            FROM split_effective_dates AS split
            WHERE split.symbol = bar.symbol AND split.effective_date > bar.date) AS factor
    FROM warehouse_sessions AS bar
)
