-- uses: vendor_lines
SELECT seq, file_name, ticker AS symbol, CAST(bar_time AS DATE) AS date, open, high, low, close,
       TRY_CAST(trunc(volume) AS BIGINT) AS volume, close AS adj_close
FROM vendor_lines
WHERE ticker = upper(ticker)
QUALIFY row_number() OVER (PARTITION BY file_name, ticker ORDER BY seq) = 1
