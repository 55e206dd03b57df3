-- uses: report_metrics, latest_reports
SELECT batch_id, layer, count(*)::INTEGER AS table_count,
       coalesce(sum(latency_ms), 0) AS total_latency_ms,
       round(coalesce(sum(storage_mb), 0), 4) AS total_storage_mb,
       round(coalesce(sum(cost_usd), 0), 6) AS total_cost_usd,
       round(avg(quality_score)::DECIMAL(18, 12), 4)::DOUBLE AS avg_quality_score
FROM report_metrics
WHERE layer IS NOT NULL AND file_path IN (SELECT file_path FROM latest_reports)
GROUP BY batch_id, layer
