-- uses: segment_scores, auc_of_segment_scores
SELECT
    dimension,
    segment,
    count(*) AS n_rows,
    count(*) FILTER (is_fpd = 1) AS n_defaults,
    avg(p) AS expected_rate,
    avg((predicted = is_fpd)::INT) AS accuracy,
    roc_auc
FROM segment_scores JOIN auc_of_segment_scores USING (part)
GROUP BY ALL
