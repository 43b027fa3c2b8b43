-- uses: release_features, prepared_of_applications
SELECT
    release_code,
    feature,
    count(row_key) AS n_rows,
    count(*) FILTER (is_missing) AS n_filled,
    count(*) FILTER (is_rare) AS n_rare,
    count(row_key) FILTER (prepared IS NULL AND release_features.is_text) AS n_uncoded
FROM release_features LEFT JOIN prepared_of_applications USING (release_code, feature)
GROUP BY ALL
