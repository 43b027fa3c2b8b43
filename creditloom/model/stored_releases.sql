-- One row per release, with its four artifacts; age 0 is the latest.
SELECT
    code AS release_code,
    row_number() OVER (ORDER BY code DESC) - 1 AS age,
    max(payload) FILTER (kind = 'missing_imputer')::JSON AS fills,
    max(payload) FILTER (kind = 'rare_imputer')::JSON AS rare,
    max(payload) FILTER (kind = 'target_encoder')::JSON AS codes,
    max(payload) FILTER (kind = 'model')::JSON AS model
FROM registry
GROUP BY code
HAVING bool_or(kind = 'model')
