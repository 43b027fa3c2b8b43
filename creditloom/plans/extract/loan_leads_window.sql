SELECT loan_id, funding_date, lead_date, bank_behavior_score, credit_risk_score
FROM loans
LEFT JOIN leads
    ON leads.applicant_id = loans.applicant_id
    AND lead_date::DATE BETWEEN funding_date::DATE - 15 AND funding_date::DATE + 5
