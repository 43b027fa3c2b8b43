-- Every stage of the preparation, per release, row and feature.
-- uses: cleaned_of_values_of_$rows, release_features
SELECT
    release_code,
    age,
    row_key,
    feature,
    is_text,
    number,
    mode,
    text IS NULL AND number IS NULL AS is_missing,
    is_text AND NOT list_contains(frequent, coalesce(cleaned, fill)) AS is_rare,
    if(is_rare, 'rare', coalesce(cleaned, fill)) AS category,
    if(is_text, codes[category], coalesce(number, try_cast(fill AS DOUBLE))) AS prepared
FROM cleaned_of_values_of_$rows
JOIN release_features USING (feature)
