-- The vendor's lines with typed cells.
WITH numbers AS (
    SELECT seq, file_name, nullif(ticker, '') AS ticker,
           CASE WHEN regexp_full_match(window_start, '\s*[+-]?\d+\s*')
                THEN TRY_CAST(window_start AS BIGINT) END AS nanos,
           [CASE WHEN regexp_full_match(cell, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
                      AND isfinite(TRY_CAST(cell AS DOUBLE))
                 THEN TRY_CAST(cell AS DOUBLE) END
            FOR cell IN [open, high, low, close, volume]] AS cells
    FROM day_aggs
)
SELECT seq, file_name, ticker,
       make_timestamp((nanos - (nanos % 1000 + 1000) % 1000) // 1000) AS bar_time,
       cells[1] AS open, cells[2] AS high, cells[3] AS low, cells[4] AS close, cells[5] AS volume
FROM numbers
