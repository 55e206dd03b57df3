-- uses: silver_news, security_symbols
SELECT symbol, seq, date
FROM (SELECT seq, date, upper(news) AS shouted FROM silver_news)
JOIN security_symbols ON contains(shouted, symbol) AND symbol <> 'ZIDX'
UNION ALL
SELECT 'ZIDX', seq, date FROM silver_news
