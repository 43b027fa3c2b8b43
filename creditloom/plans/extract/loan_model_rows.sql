-- uses: distinct_new_loans, loan_borrowers, borrower_emails
SELECT
    loan_id, funding_date, is_fpd, is_zpd,
    age_of_customer::DOUBLE AS age_of_customer,
    bank_name,
    salary::DOUBLE AS salary,
    (
        SELECT email_domain FROM borrower_emails AS emails
        WHERE emails.customer_id = loan.customer_id
        ORDER BY detail_id DESC NULLS LAST LIMIT 1
    ) AS email_domain,
    months_on_job::DOUBLE AS months_on_job,
    pay_frequency,
    funded_amount::DOUBLE AS funded_amount,
    acc_len::DOUBLE AS acc_len,
    state_code,
    affiliate,
    (
        SELECT min(schedule_payment)::DOUBLE FROM loan_payments AS payments
        WHERE payments.loan_id = loan.loan_id AND period_number = 1
    ) / pay_check AS pti,
    flag_company_name
FROM distinct_new_loans AS loan
JOIN loan_borrowers USING (loan_id)
