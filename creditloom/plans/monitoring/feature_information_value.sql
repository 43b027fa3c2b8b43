-- uses: prepared_of_labelled_applications, edges_of_labelled_applications
WITH counts AS (
    SELECT
        feature,
        CASE
            WHEN is_text THEN category
            WHEN is_missing THEN 'missing'
            ELSE len([edge FOR edge IN edges IF edge < number])::VARCHAR
        END AS bin,
        count(*) FILTER (is_fpd = 0) AS n_good,
        count(*) FILTER (is_fpd = 1) AS n_bad
    FROM prepared_of_labelled_applications
    JOIN labelled_applications USING (row_key)
    LEFT JOIN edges_of_labelled_applications USING (feature)
    WHERE age = 0
    GROUP BY 1, 2
), shares AS (
    SELECT
        *,
        (n_good + 0.5) / nullif(sum(n_good) OVER (PARTITION BY feature), 0) AS g,
        (n_bad + 0.5) / nullif(sum(n_bad) OVER (PARTITION BY feature), 0) AS b
    FROM counts
)
SELECT
    feature, bin, n_good, n_bad,
    ln(g / b) AS woe,
    sum((g - b) * ln(g / b)) OVER (PARTITION BY feature) AS information_value
FROM shares
