-- uses: model_features, values_of_applications
SELECT
    feature,
    count(row_key) FILTER (text IS NULL AND number IS NULL) AS n_missing,
    median(number) AS num_value,
    if(is_text, 'MISSING', NULL) AS str_value
FROM model_features LEFT JOIN values_of_applications USING (feature)
GROUP BY feature, is_text
