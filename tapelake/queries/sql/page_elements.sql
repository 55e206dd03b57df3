-- The elements of each readable page's list of bars or posts.
WITH pages AS (
    SELECT *, CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS document FROM api_pages
),
lists AS (
    SELECT seq, endpoint, subject, request_day, document ->> 'status' AS status,
           CASE endpoint WHEN 'bars' THEN json_extract(document, '$.results[*]')
                         WHEN 'posts' THEN json_extract(document, '$.data[*]') END AS elements
    FROM pages
)
SELECT * EXCLUDE (elements), unnest(elements) AS element,
       CAST(generate_subscripts(elements, 1) - 1 AS INTEGER) AS position
FROM lists
