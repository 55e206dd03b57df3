SELECT group_key, coalesce(first(group_label ORDER BY seq), group_key) AS group_label
FROM universe
GROUP BY group_key
