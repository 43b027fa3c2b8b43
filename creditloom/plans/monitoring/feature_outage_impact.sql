-- uses: model_features, outage_scores, auc_of_outage_scores, latest_scores, auc_of_latest_scores
SELECT
    feature,
    count(*) FILTER (changed.predicted <> ordinary.predicted) AS n_flipped,
    avg(abs(changed.score - ordinary.score)) AS mean_abs_change,
    any_value(roc_auc) AS roc_auc,
    (SELECT roc_auc FROM auc_of_latest_scores) AS full_roc_auc
FROM model_features
LEFT JOIN outage_scores AS changed ON changed.part = feature
LEFT JOIN auc_of_outage_scores USING (part)
LEFT JOIN latest_scores AS ordinary USING (input_id)
GROUP BY feature
