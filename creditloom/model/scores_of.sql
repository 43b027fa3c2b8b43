-- Each row with its score under each release, found by walking every tree.
-- uses: prepared_of_$rows, stored_releases
WITH RECURSIVE trees AS (
    SELECT release_code, unnest(trees) AS nodes, generate_subscripts(trees, 1) AS tree
    FROM (SELECT release_code, (model -> 'trees')::JSON[] AS trees FROM stored_releases)
), nodes AS MATERIALIZED (
    SELECT release_code, tree, unnest(from_json(nodes, '[{
        "node": "INT", "feature": "VARCHAR", "threshold": "DOUBLE",
        "yes": "INT", "no": "INT", "missing": "INT", "leaf": "DOUBLE"
    }]'), recursive := true)
    FROM trees
), walk AS (
    SELECT release_code, row_key, tree, 0 AS node
    FROM prepared_of_$rows JOIN trees USING (release_code)
    WHERE feature = 'pti'
    UNION ALL
    SELECT
        release_code,
        row_key,
        tree,
        CASE WHEN prepared IS NULL THEN missing WHEN prepared < threshold THEN yes ELSE "no" END
    FROM walk
    JOIN nodes USING (release_code, tree, node)
    JOIN prepared_of_$rows USING (release_code, row_key, feature)
), sums AS (
    SELECT release_code, row_key, sum(leaf) AS leaves
    FROM walk JOIN nodes USING (release_code, tree, node)
    GROUP BY ALL
)
SELECT
    $rows.*,
    release_code,
    age,
    1 / (1 + exp(-((model ->> 'base_margin')::DOUBLE + leaves))) AS p,
    1000 * (1 - p) AS score,
    (p > 0.5)::INT AS predicted,
    least(floor(score / 100), 9)::INT AS band
FROM sums
JOIN stored_releases USING (release_code)
JOIN $rows USING (row_key)
