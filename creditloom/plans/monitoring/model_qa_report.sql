-- uses: latest_scores, auc_of_latest_scores, stored_releases
SELECT
    (SELECT max(release_code) FROM stored_releases) AS release_code,
    count(*) AS n_rows,
    count(*) FILTER (is_fpd IN (0, 1)) AS n_labelled,
    count(*) FILTER (predicted = 1 AND is_fpd = 1) AS tp,
    count(*) FILTER (predicted = 1 AND is_fpd = 0) AS fp,
    count(*) FILTER (predicted = 0 AND is_fpd = 1) AS fn,
    count(*) FILTER (predicted = 0 AND is_fpd = 0) AS tn,
    tp / nullif(tp + fp, 0) AS precision_rate,
    tp / nullif(tp + fn, 0) AS recall_rate,
    (tp + tn) / nullif(n_labelled, 0) AS accuracy,
    (SELECT roc_auc FROM auc_of_latest_scores) AS roc_auc
FROM latest_scores
