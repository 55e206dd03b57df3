-- uses: readable_reports
SELECT batch_id, file_path, generated_at, len(layers)::INTEGER AS table_count,
       row_number() OVER (ORDER BY generated_at DESC, file_path) AS position,
       position = 1 AS is_current
FROM (
    SELECT * FROM readable_reports
    QUALIFY row_number() OVER (PARTITION BY batch_id ORDER BY file_path) = 1
)
