-- uses: readable_reports
SELECT file_path, position, batch_id, element ->> 'layer' AS layer,
       element ->> 'table' AS table_name,
       coalesce(element ->> 'data_type', 'aggregated') AS data_type,
       (element ->> 'latency_ms')::DOUBLE AS latency_ms,
       (element ->> 'storage_mb')::DOUBLE AS storage_mb,
       (element ->> 'estimated_cost_usd')::DOUBLE AS cost_usd,
       coalesce((element ->> '$.quality.quality_score')::DOUBLE, 0) AS quality_score,
       coalesce((element ->> '$.quality.row_count')::BIGINT, 0) AS row_count
FROM (
    SELECT *, unnest(layers) AS element, (generate_subscripts(layers, 1) - 1)::INTEGER AS position
    FROM readable_reports
)
