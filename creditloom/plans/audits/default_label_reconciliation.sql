-- uses: distinct_new_loans, loan_first_payments
SELECT
    loan_id,
    is_fpd,
    CASE
        WHEN all_paid IS NULL THEN 'no_payment'
        WHEN all_paid THEN 'clean'
        WHEN is_fatal = 1 THEN 'fatal'
        WHEN any_paid THEN 'recovered'
        ELSE 'returned'
    END AS evidence,
    CASE is_fpd
        WHEN 1 THEN evidence = 'clean'
        WHEN 0 THEN evidence IN ('fatal', 'returned')
        ELSE false
    END AS disagrees
FROM distinct_new_loans
JOIN (SELECT DISTINCT loan_id, is_fatal FROM loan_first_payments) USING (loan_id)
LEFT JOIN (
    SELECT
        loan_id,
        bool_and(return_code IS NULL) AS all_paid,
        bool_or(return_code IS NULL) AS any_paid
    FROM loan_payments
    WHERE period_number = 1
    GROUP BY loan_id
) USING (loan_id)
