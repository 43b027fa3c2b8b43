-- uses: latest_scores
SELECT
    decile::INT AS decile,
    count(*) AS n_rows,
    count(*) FILTER (is_fpd = 1) AS n_defaults,
    min(score) AS min_score,
    max(score) AS max_score,
    avg(is_fpd) AS default_rate,
    avg(p) AS expected_rate,
    sum(n_defaults) OVER (ORDER BY decile) / nullif(sum(n_defaults) OVER (), 0) AS captured_share,
    default_rate / nullif(sum(n_defaults) OVER () / sum(n_rows) OVER (), 0) AS lift
FROM (
    SELECT
        *,
        (row_number() OVER (ORDER BY score, input_id) - 1) * 10 // count(*) OVER () + 1 AS decile
    FROM latest_scores
    WHERE is_fpd IN (0, 1)
)
GROUP BY decile
