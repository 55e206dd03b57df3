-- The symbol lists' entries, with each symbol stripped and in upper case.
SELECT * REPLACE (
    regexp_replace(upper(symbol), '^[\s\p{Z}\x0b\x85]+|[\s\p{Z}\x0b\x85]+$', '', 'g') AS symbol
)
FROM universe
