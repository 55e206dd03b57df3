-- uses: list_entries
SELECT seq, symbol,
       coalesce((SELECT min(security_name) FROM securities WHERE act_symbol = symbol), symbol)
           AS security_name
FROM (
    SELECT seq, if(regexp_full_match(symbol, '[A-Z0-9.]{1,12}'), symbol, 'ZIDX') AS symbol
    FROM list_entries
)
