-- uses: bronze_prices, silver_prices, silver_digest, gold_daily_kpis
SELECT symbol, count(*) AS bronze_rows,
       (SELECT count(*) FROM silver_prices WHERE symbol = bronze.symbol) AS silver_rows,
       (SELECT count(*) FROM silver_digest WHERE symbol = bronze.symbol) AS digest_rows,
       (SELECT count(*) FROM gold_daily_kpis WHERE symbol = bronze.symbol) AS gold_rows,
       'staged-1' AS batch_id
FROM bronze_prices AS bronze
GROUP BY symbol
