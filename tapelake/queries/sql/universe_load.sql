-- uses: list_entries, group_labels
WITH members AS (
    SELECT group_key, symbol, coalesce(name, symbol) AS name, coalesce(sector, 'Autre') AS sector,
           CASE WHEN market_cap_b <> 0 AND isfinite(market_cap_b) THEN market_cap_b ELSE 1 END
               AS market_cap_b
    FROM list_entries
    WHERE regexp_full_match(symbol, '[A-Z0-9.-]{1,10}')
    QUALIFY row_number() OVER (PARTITION BY group_key, symbol ORDER BY seq) = 1
)
SELECT group_key, symbol, group_label, name, sector, market_cap_b,
       (row_number() OVER (PARTITION BY group_key ORDER BY sector, symbol))::INTEGER AS position
FROM members JOIN group_labels USING (group_key)
