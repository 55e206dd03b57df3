-- uses: temporal_split, training_set_symbol
WITH features AS (
    SELECT symbol, date, split, unnest([1, 2, 3, 4]) AS feature,
           unnest([daily_return_pct, volatility_5d, news_count, finance_news_ratio]) AS x
    FROM temporal_split JOIN training_set_symbol USING (symbol, date)
    WHERE eligible
),
scales AS (
    SELECT symbol, feature, avg(x) AS mean, if(min(x) = max(x), 1, stddev_pop(x)) AS deviation
    FROM features
    WHERE split = 'train'
    GROUP BY symbol, feature
)
SELECT symbol, date, split, z[1] AS z_return, z[2] AS z_volatility, z[3] AS z_news_count,
       z[4] AS z_finance_ratio
FROM (
    SELECT symbol, date, split, list((x - mean) / deviation ORDER BY feature) AS z
    FROM features JOIN scales USING (symbol, feature)
    GROUP BY symbol, date, split
)
