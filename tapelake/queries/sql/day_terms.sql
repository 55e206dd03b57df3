-- uses: day_texts
-- Full lower-casing turns a dotted capital I into an i and a combining dot.
-- The list holds the stop words.
WITH words AS (
    SELECT date,
           [word FOR word IN regexp_extract_all(
                lower(replace(headline_text, chr(304), 'i' || chr(775))), '[\p{L}\p{N}_]{2,}')
            IF word NOT IN ('after', 'an', 'and', 'any', 'as', 'at', 'before', 'by', 'for', 'from',
                            'in', 'is', 'it', 'its', 'my', 'not', 'of', 'on', 'or', 'over', 'so',
                            'the', 'this', 'to', 'what', 'why', 'with')] AS kept
    FROM day_texts
)
SELECT date, term, count(*)::INTEGER AS tf
FROM (
    SELECT date,
           unnest(kept || [kept[i] || ' ' || kept[i + 1] FOR i IN range(1, len(kept))]) AS term
    FROM words
)
GROUP BY date, term
