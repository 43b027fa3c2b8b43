-- uses: competing_scores, auc_of_competing_scores
SELECT
    part AS score_name,
    count(score) AS n_scored,
    count(score) FILTER (is_fpd = 1) AS n_defaults,
    count(score) / nullif(count(is_fpd), 0) AS coverage,
    roc_auc
FROM unnest(['risk_score', 'bank_behavior_score', 'credit_risk_score', 'model_score'])
    AS names(part)
LEFT JOIN competing_scores USING (part)
LEFT JOIN auc_of_competing_scores USING (part)
GROUP BY ALL
