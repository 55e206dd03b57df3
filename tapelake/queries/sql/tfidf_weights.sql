-- uses: temporal_split, day_terms, tfidf_vocabulary
SELECT symbol, date, term, tf,
       (1 + ln(tf)) * idf / sqrt(sum(((1 + ln(tf)) * idf) ** 2) OVER (PARTITION BY symbol, date))
           AS weight
FROM temporal_split JOIN day_terms USING (date) JOIN tfidf_vocabulary USING (symbol, term)
