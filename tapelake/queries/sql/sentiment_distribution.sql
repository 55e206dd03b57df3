-- uses: symbol_mentions, headline_sentiment
SELECT symbol, sentiment, list_position(['Positif', 'Neutre', 'Négatif'], sentiment) AS position,
       count(*) AS headline_count
FROM symbol_mentions JOIN headline_sentiment USING (seq)
GROUP BY symbol, sentiment
