-- uses: symbol_mentions, headline_sentiment
-- The exact shares, which a sample of each symbol's headlines estimates.
SELECT symbol, count(*) AS sample_size,
       avg((sentiment = 'Positif')::INTEGER) AS positive_share,
       avg((sentiment = 'Neutre')::INTEGER) AS neutral_share,
       avg((sentiment = 'Négatif')::INTEGER) AS negative_share
FROM symbol_mentions JOIN headline_sentiment USING (seq)
GROUP BY symbol
