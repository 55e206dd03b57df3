-- uses: silver_news
-- The patterns list the positive and the negative terms.
SELECT seq, date,
       CASE WHEN regexp_matches(lower(news), 'beat|boost|bull|climb|gain|growth|high|jump|profit|'
                     || 'rally|record|rise|soar|surge') THEN 'Positif'
            WHEN regexp_matches(lower(news), 'bear|crash|decline|down|drop|fall|fear|loss|plunge|'
                     || 'recession|sell-off|selloff|slump|tumble|warning') THEN 'Négatif'
            ELSE 'Neutre' END AS sentiment
FROM silver_news
