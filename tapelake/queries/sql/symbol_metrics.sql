-- uses: lookback_panel, periods
-- Closes and moves are listed from the newest back.
WITH histories AS (
    SELECT symbol, max(date) AS last_date, list(close ORDER BY date DESC) AS closes
    FROM lookback_panel
    GROUP BY symbol
),
changes AS (
    SELECT *, [closes[i] - closes[i + 1] FOR i IN range(1, len(closes))] AS moves
    FROM histories, periods
),
strengths AS (
    SELECT *,
           [CASE WHEN len(part) < 14 THEN NULL WHEN list_min(part) >= 0 THEN 100
                 ELSE 100 - 100 / (1 + list_sum([greatest(move, 0) FOR move IN part])
                                     / list_sum([greatest(-move, 0) FOR move IN part])) END
            FOR part IN [moves[1:14], moves[n + 1:n + 14]]] AS rsi,
           unnest(['performance', 'rsi', 'up_down_days']) AS measurement
    FROM changes
)
SELECT symbol, measurement, period,
       CASE WHEN measurement = 'performance' THEN (closes[1] / nullif(closes[n + 1], 0) - 1) * 100
            WHEN measurement = 'up_down_days' THEN list_sum([sign(move) FOR move IN moves[:n]])
            WHEN period = '1D' THEN rsi[1]
            ELSE rsi[1] - rsi[2] END AS metric_value,
       last_date, closes[1] AS last_close, closes[2] AS prev_close,
       CASE WHEN measurement = 'performance' THEN closes[1] - closes[2] END AS change_abs
FROM strengths
