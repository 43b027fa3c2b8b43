-- uses: loan_leads_window
SELECT
    loan_id,
    lead_date,
    (funding_date::DATE - lead_date::DATE)::INT AS days_before,
    bank_behavior_score,
    credit_risk_score
FROM loan_leads_window
WHERE lead_date IS NOT NULL
