-- uses: silver_news
SELECT date, string_agg(news, ' ' ORDER BY seq) AS headline_text
FROM (
    SELECT * FROM silver_news
    WHERE date IS NOT NULL AND news <> 'nan'
    QUALIFY row_number() OVER (PARTITION BY date ORDER BY seq) <= 25
)
WHERE lower(news) <> 'nan'
GROUP BY date
