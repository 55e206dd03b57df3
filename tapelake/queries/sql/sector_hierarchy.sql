-- uses: market_carpet
WITH leaves AS (
    SELECT group_key, unnest(['equal', 'price', 'market_cap']) AS size_mode, sector, symbol,
           'symbol' AS level, unnest([size_equal, size_price, size_market_cap]) AS size_value,
           metric_value
    FROM market_carpet
    WHERE measurement = 'performance' AND period = '1D' AND metric_value IS NOT NULL
)
SELECT * FROM leaves
UNION ALL
SELECT group_key, size_mode, sector, '', 'sector', sum(size_value),
       sum(size_value * metric_value) / sum(size_value)
FROM leaves
GROUP BY group_key, size_mode, sector
