-- The four scores of each labelled new loan.
-- uses: scores_of_keyed_model_rows, latest_risk_score, bureau_facts_at_funding
SELECT
    loans.is_fpd,
    unnest(['risk_score', 'bank_behavior_score', 'credit_risk_score', 'model_score']) AS part,
    unnest([risk_score, bank_behavior_score, credit_risk_score, score]) AS score
FROM loans
JOIN scores_of_keyed_model_rows USING (loan_id)
JOIN bureau_facts_at_funding USING (loan_id)
JOIN latest_risk_score USING (applicant_id)
WHERE age = 0 AND loans.is_fpd IN (0, 1)
