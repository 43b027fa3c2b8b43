-- uses: scores_of_keyed_model_rows, loan_first_payments, loan_prior_day_delinquency
SELECT
    band AS score_band,
    count(*) AS n_loans,
    count(*) FILTER (is_fpd IN (0, 1)) AS n_labelled,
    count(*) FILTER (is_fpd = 1) AS n_fpd,
    count(*) FILTER (is_zpd = 1) AS n_zpd,
    count(*) FILTER (is_fatal = 1) AS n_fatal,
    count(*) FILTER (is_late = 1) AS n_late,
    sum(coalesce(funded_amount, 0))::DECIMAL(29, 4) AS funded_total,
    sum(coalesce(principal_paid, 0))::DECIMAL(29, 4) AS principal_total,
    sum(coalesce(payments_amount, 0))::DECIMAL(29, 4) AS payments_total
FROM loans
JOIN (SELECT loan_id, band FROM scores_of_keyed_model_rows WHERE age = 0) USING (loan_id)
JOIN (SELECT DISTINCT loan_id, is_fatal FROM loan_first_payments) USING (loan_id)
JOIN (SELECT loan_id, max(is_late) AS is_late FROM loan_prior_day_delinquency GROUP BY ALL)
    USING (loan_id)
GROUP BY ALL
