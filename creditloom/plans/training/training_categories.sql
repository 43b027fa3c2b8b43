-- Each application's five categories before any grouping.
-- uses: model_features, cleaned_of_values_of_applications
SELECT row_key AS input_id, feature, coalesce(cleaned, 'MISSING') AS category
FROM cleaned_of_values_of_applications JOIN model_features USING (feature)
WHERE is_text
