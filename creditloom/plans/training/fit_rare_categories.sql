-- uses: training_categories
SELECT
    feature,
    category,
    count(*) AS n_rows,
    count(*) / (SELECT count(*) FROM model_inputs) AS share,
    20 * count(*) >= (SELECT count(*) FROM model_inputs) AS is_frequent,
    row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, category) = 1 AS is_mode
FROM training_categories
GROUP BY feature, category
