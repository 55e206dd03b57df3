-- Every headline with its day and its title stripped of white space.
SELECT seq, source_table, forum,
       CASE WHEN regexp_matches(date, '^\d{4}-\d\d-\d\d') AND date NOT LIKE '0000%'
            THEN TRY_CAST(left(date, 10) AS DATE) END AS date,
       regexp_replace(news, '^[\s\p{Z}\x0b\x85]+|[\s\p{Z}\x0b\x85]+$', '', 'g') AS title
FROM headlines
