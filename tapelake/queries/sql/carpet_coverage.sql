-- uses: group_labels, universe_load, lookback_panel
SELECT group_key, group_labels.group_label, count(DISTINCT member.symbol) AS symbols_total,
       count(DISTINCT panel.symbol) AS symbols_with_data,
       min(date) AS data_from, max(date) AS data_to
FROM group_labels
LEFT JOIN universe_load AS member USING (group_key)
LEFT JOIN lookback_panel AS panel ON panel.symbol = member.symbol
GROUP BY ALL
