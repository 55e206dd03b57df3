"""SQL equivalents of the corpus queries, where expressible, for DuckDB and as test references.

Each statement expects the tables to be registered as views of the same name.
"""

DEDUPLICATED_LINES = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
),
windows AS (
    SELECT doc_id, place AS first_line, lead(place, 2) OVER w AS last_line,
           [bare, lead(bare) OVER w, lead(bare, 2) OVER w] AS content
    FROM (SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS bare FROM lines)
    WHERE bare <> ''
    WINDOW w AS (PARTITION BY doc_id ORDER BY place)
),
removed AS (
    SELECT DISTINCT doc_id, unnest(range(first_line, last_line + 1)) AS place, true AS gone
    FROM (
        SELECT * FROM windows WHERE last_line IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY content ORDER BY doc_id, first_line) > 1
    )
),
rebuilt AS (
    SELECT doc_id, count(gone) AS lines_removed,
           coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (gone IS NULL), '') AS kept
    FROM lines LEFT JOIN removed USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, kept AS text, coalesce(lines_removed, 0) AS lines_removed
FROM documents LEFT JOIN rebuilt USING (doc_id)
"""

BENCHMARK_LEAKS = r"""
WITH texts AS (
    SELECT is_item, id, words, least(len(words), 5) AS own_width
    FROM (
        SELECT *, regexp_extract_all(replace(lower(text), 'ß', 'ss'), '[\pL\pN]+') AS words
        FROM (
            SELECT false AS is_item, doc_id AS id, text FROM documents
            UNION ALL SELECT true, item_id, text FROM benchmark
        )
    )
    WHERE len(words) > 0
),
shingles AS (
    SELECT DISTINCT is_item, id,
           unnest([words[i:i + width - 1] FOR i IN range(1, len(words) - width + 2)]) AS shingle
    FROM texts, (SELECT DISTINCT own_width AS width FROM texts WHERE is_item)
    WHERE NOT is_item OR width = own_width
),
items AS (
    SELECT id AS item_id, shingle, count(*) OVER (PARTITION BY id) AS size
    FROM shingles WHERE is_item
),
leaks AS (
    SELECT id AS doc_id, item_id, count(*) / size AS share
    FROM shingles JOIN items USING (shingle)
    WHERE NOT is_item
    GROUP BY id, item_id, size
    HAVING share >= 0.8
)
SELECT doc_id, count(item_id) > 0 AS contaminated, coalesce(max(share), 0) AS containment,
       coalesce(list(item_id ORDER BY item_id) FILTER (item_id IS NOT NULL), []) AS item_ids
FROM documents LEFT JOIN leaks USING (doc_id)
GROUP BY doc_id
"""

EXACT_NEIGHBOURS = """
SELECT asked.vec_id AS query_id,
       row_number() OVER (PARTITION BY query_id ORDER BY cosine DESC, other.vec_id)::INT AS rank,
       other.vec_id, cosine AS score
FROM embeddings AS asked, embeddings AS other,
     (SELECT list_cosine_similarity(asked.embedding::DOUBLE[], other.embedding::DOUBLE[]) AS cosine)
WHERE asked.vec_id % 50 = 0 AND other.vec_id <> asked.vec_id
QUALIFY rank <= 5
"""

MATCHING_URL_RULES = """
SELECT page_id, host, path, arg_max(rule, length(rule)) AS rule
FROM (
    SELECT page_id, lower(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)) AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
LEFT JOIN (VALUES ('net/'), ('example.net/en/'), ('example.com/de/'), ('org/fr/')) AS rules (rule)
       ON ends_with('.' || host, '.' || split_part(rule, '/', 1))
      AND starts_with(path, rule[strpos(rule, '/'):])
GROUP BY ALL
"""
