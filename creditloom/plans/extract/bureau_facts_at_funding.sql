-- uses: distinct_new_loans, loan_leads_window, loan_bureau_inquiries
SELECT
    loan_id, lead_date, bank_behavior_score, credit_risk_score,
    count(DISTINCT inquiry_id) FILTER (date_requested <= funding_date) AS n_prior_inquiries,
    max(date_requested) FILTER (date_requested <= funding_date) AS last_inquiry_at,
    count(DISTINCT inquiry_id) FILTER (date_requested > funding_date) AS n_later_inquiries
FROM distinct_new_loans
JOIN loan_bureau_inquiries USING (loan_id)
LEFT JOIN (
    SELECT DISTINCT ON (loan_id) * EXCLUDE (funding_date)
    FROM loan_leads_window
    WHERE lead_date <= funding_date
    ORDER BY lead_date DESC, bank_behavior_score DESC NULLS LAST, credit_risk_score DESC NULLS LAST
) USING (loan_id)
GROUP BY ALL
