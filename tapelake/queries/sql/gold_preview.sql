-- uses: gold_daily_kpis
SELECT * FROM gold_daily_kpis ORDER BY date DESC, symbol LIMIT 100
