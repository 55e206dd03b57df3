-- uses: temporal_split
SELECT symbol, fold, n - (5 - fold) * (n // 6) AS train_rows, n // 6 AS valid_rows,
       days[1] AS train_start, days[train_rows] AS train_end,
       days[train_rows + 1] AS valid_start, days[train_rows + valid_rows] AS valid_end
FROM (
    SELECT symbol, count(*) AS n, list(date ORDER BY date) AS days, unnest([0, 1, 2, 3, 4]) AS fold
    FROM temporal_split
    WHERE split = 'train'
    GROUP BY symbol
    HAVING count(*) >= 80
)
