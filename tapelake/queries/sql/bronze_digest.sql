-- uses: bronze_prices, day_titles
WITH sessions AS (
    SELECT * FROM bronze_prices
    WHERE date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY seq) = 1
),
labelled AS (
    SELECT symbol, date,
           CASE WHEN lead(open) OVER (PARTITION BY symbol ORDER BY date) > open
                THEN 1 ELSE 0 END AS label
    FROM sessions
)
SELECT symbol, date, label, titles FROM labelled JOIN day_titles USING (date)
