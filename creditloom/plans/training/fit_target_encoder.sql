-- uses: training_categories, fit_rare_categories
SELECT
    feature,
    if(is_frequent, category, 'rare') AS category,
    count(*) AS n_labelled,
    count(*) FILTER (is_fpd = 1) AS n_defaults,
    n_defaults / n_labelled AS encoding
FROM training_categories
JOIN fit_rare_categories USING (feature, category)
JOIN model_inputs USING (input_id)
WHERE is_fpd IN (0, 1)
GROUP BY 1, 2
