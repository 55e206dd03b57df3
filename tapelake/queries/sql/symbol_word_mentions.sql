-- uses: silver_news, security_symbols
SELECT DISTINCT symbol, seq, date
FROM (
    SELECT seq, date, unnest(regexp_extract_all(upper(news), '[\p{L}\p{N}.]+')) AS word
    FROM silver_news
)
JOIN security_symbols ON trim(word, '.') = symbol
