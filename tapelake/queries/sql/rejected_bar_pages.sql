SELECT seq, subject, fetched_at,
       CASE WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'unreadable body'
            WHEN (document ->> 'status') NOT IN ('OK', 'DELAYED')
            THEN 'status ' || (document ->> 'status') END AS reason
FROM (SELECT *, CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS document FROM api_pages)
WHERE endpoint = 'bars' AND reason IS NOT NULL
