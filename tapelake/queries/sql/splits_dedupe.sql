WITH usable AS (
    SELECT act_symbol, to_factor / for_factor AS ratio,
           TRY_CAST(left(ex_date, 10) AS DATE) AS day
    FROM stock_splits
    WHERE regexp_matches(ex_date, '^\d{4}-\d\d-\d\d')
      AND to_factor > 0 AND for_factor > 0 AND isfinite(to_factor) AND isfinite(for_factor)
)
SELECT symbol, ratio, max(day) AS ex_date
FROM (
    SELECT act_symbol AS symbol, ratio, day FROM usable
    UNION ALL
    SELECT securities.act_symbol, ratio, day
    FROM usable JOIN securities ON securities.split_alias = usable.act_symbol
)
WHERE symbol IS NOT NULL AND day IS NOT NULL AND ratio <> 1
GROUP BY symbol, ratio
