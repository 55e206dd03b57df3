-- uses: daily_mentions
SELECT * FROM daily_mentions WHERE date BETWEEN DATE '2025-01-01' AND DATE '2026-06-30'
