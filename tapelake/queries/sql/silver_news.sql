-- uses: dated_headlines, finance_terms
SELECT seq, date, news, forum,
       CAST(length(news) AS INTEGER) AS headline_length,
       CAST(len(string_split(news, ' ')) AS INTEGER) AS word_count,
       regexp_matches(lower(news), (SELECT pattern FROM finance_terms)) AS has_finance_keyword,
       CAST(date IS NOT NULL AS DOUBLE) AS quality_score
FROM (SELECT *, regexp_replace(title, '[\s\p{Z}\x0b\x85]+', ' ', 'g') AS news FROM dated_headlines)
WHERE news <> ''
QUALIFY row_number() OVER (PARTITION BY date, news ORDER BY seq) = 1
