-- uses: temporal_split, day_terms
SELECT symbol, term, count(*) AS doc_freq, sum(tf)::BIGINT AS term_count,
       ln((1 + train_rows) / (1 + count(*))) + 1 AS idf
FROM temporal_split JOIN day_terms USING (date)
WHERE eligible AND split = 'train'
GROUP BY symbol, train_rows, term
HAVING count(*) >= 3
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY term_count DESC, term) <= 300
