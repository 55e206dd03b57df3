-- uses: dated_headlines, bronze_prices
WITH bounds AS (
    SELECT coalesce(min(date), (SELECT min(date) FROM bronze_prices)) AS first_day,
           coalesce(max(date), (SELECT max(date) FROM bronze_prices)) AS last_day
    FROM dated_headlines
),
days AS (
    SELECT CAST(unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS DATE) AS date
    FROM bounds
)
SELECT date, strftime(date, '%Y/%m/%Y-%m-%d.csv.gz') AS file_key
FROM days
WHERE isodow(date) <= 5 AND date || '.csv.gz' NOT IN (SELECT file_name FROM day_aggs)
