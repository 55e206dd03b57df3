-- uses: symbol_mentions
SELECT symbol, date, count(*) AS mention_count,
       count(*) / max(count(*)) OVER (PARTITION BY symbol) AS intensity
FROM symbol_mentions
WHERE symbol <> 'ZIDX' AND date IS NOT NULL
GROUP BY symbol, date
