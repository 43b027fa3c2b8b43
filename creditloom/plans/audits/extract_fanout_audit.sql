-- uses: distinct_new_loans, borrower_emails, loan_leads_window, loan_prior_day_delinquency
-- uses: loan_bureau_inquiries, loan_feature_extract
SELECT
    loan_id,
    coalesce(len(migration_types), 0) AS n_migrations,
    (SELECT count(*) FROM borrower_emails WHERE customer_id = loan.customer_id) AS n_emails,
    (SELECT count(lead_date) FROM loan_leads_window WHERE loan_id = loan.loan_id) AS n_leads,
    (SELECT count(*) FROM loan_payments WHERE loan_id = loan.loan_id AND period_number = 1)
        AS n_first_payments,
    (SELECT count(db_date) FROM loan_prior_day_delinquency WHERE loan_id = loan.loan_id)
        AS n_snapshots,
    (SELECT count(inquiry_id) FROM loan_bureau_inquiries WHERE loan_id = loan.loan_id)
        AS n_inquiries,
    (SELECT count(*) FROM loan_feature_extract WHERE loan_id = loan.loan_id) AS extract_rows
FROM distinct_new_loans AS loan
JOIN applicants USING (applicant_id)
