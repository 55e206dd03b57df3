-- uses: training_set_symbol
WITH years AS (
    SELECT symbol,
           CASE WHEN bool_or(year(date) = 2026) THEN 2026 ELSE max(year(date)) END::INTEGER
               AS holdout_year
    FROM training_set_symbol
    GROUP BY symbol
)
SELECT symbol, date, label, if(year(date) < holdout_year, 'train', 'holdout') AS split,
       holdout_year,
       count(*) FILTER (year(date) < holdout_year) OVER (PARTITION BY symbol) AS train_rows,
       train_rows >= 50 AS eligible
FROM training_set_symbol JOIN years USING (symbol)
WHERE year(date) <= holdout_year
