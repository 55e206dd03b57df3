-- uses: report_metrics, latest_reports
SELECT report.batch_id,
       coalesce(bool_and(quality_score >= 0.8) FILTER (layer = 'bronze'), false) AS bronze_ok,
       coalesce(bool_and(quality_score >= 0.8) FILTER (layer = 'silver'), false) AS silver_ok,
       coalesce(bool_and(quality_score >= 0.8) FILTER (layer = 'gold'), true) AS gold_ok,
       coalesce(arg_min(row_count, metric.position) FILTER (table_name = 'stock_prices'), 0)
           AS price_rows,
       coalesce(arg_min(row_count, metric.position) FILTER (table_name = 'news'), 0) AS news_rows,
       coalesce(arg_min(row_count, metric.position) FILTER (table_name = 'daily_market_kpis'), 0)
           AS gold_rows
FROM latest_reports AS report LEFT JOIN report_metrics AS metric USING (file_path)
GROUP BY report.batch_id
