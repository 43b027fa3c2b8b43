-- uses: request_bodies, request_values
WITH lengths AS (
    SELECT
        inquiry_id,
        min(len(cells)) AS shortest,
        max(len(cells)) AS longest,
        count(*) FILTER (list_count(cells) > 0) AS n_keys
    FROM request_values
    GROUP BY ALL
), mistyped AS (
    SELECT DISTINCT inquiry_id, true AS is_mistyped
    FROM (SELECT inquiry_id, key, is_text, unnest(cells) AS cell FROM request_values)
    WHERE json_type(cell) <> 'NULL' AND NOT CASE
        WHEN is_text THEN json_type(cell) = 'VARCHAR'
        WHEN json_type(cell) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN true
        ELSE key = 'PTI'
            AND regexp_full_match(cell ->> '$', '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
    END
)
SELECT
    inquiry_id,
    CASE
        WHEN body IS NULL THEN 'bad_json'
        WHEN json_type(body) NOT IN ('ARRAY', 'OBJECT') OR shortest = 0 OR shortest < longest
            OR list_bool_or([kind <> 'OBJECT' FOR kind IN json_type(body, '$[*]')]) THEN 'bad_shape'
        WHEN n_keys < 11 THEN 'missing_feature'
        WHEN is_mistyped THEN 'bad_value'
        ELSE 'ok'
    END AS verdict,
    if(verdict = 'ok', longest, NULL)::INT AS n_records
FROM request_bodies
JOIN lengths USING (inquiry_id)
LEFT JOIN mistyped USING (inquiry_id)
