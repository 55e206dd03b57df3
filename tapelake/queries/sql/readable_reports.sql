SELECT file_path, document ->> 'batch_id' AS batch_id,
       coalesce(document ->> 'generated_at', '') AS generated_at,
       json_extract(document, '$.layers[*]') AS layers
FROM (
    SELECT *, CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS document FROM run_reports
)
WHERE json_type(document -> 'batch_id') = 'VARCHAR' AND (document ->> 'batch_id') <> ''
