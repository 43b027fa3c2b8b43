-- uses: new_loans, loan_borrowers, loan_borrower_emails, loan_leads_window, loan_first_payments
-- uses: loan_prior_day_delinquency, loan_bureau_inquiries, latest_risk_score
SELECT
    new_loans.* EXCLUDE (principal_paid, payments_amount),
    db_date, current_period, days_since_due_date, is_late, current_period AS db_current_period,
    loan_borrowers.pay_frequency, dob, email_address,
    salary, place_of_employ, work_department, years_on_job, employer_months_on_job,
    residence_type, state_code, acc_len_year, acc_len_month, bank_name, risk_score,
    principal_paid, payments_amount, db_last_balance, db_loan_status,
    is_fatal, schedule_payment, return_code,
    lead_date, bank_behavior_score, credit_risk_score, service_response_detail,
    email_domain, loan_borrowers.age_of_customer, flag_company_name, acc_len,
    schedule_payment::DOUBLE / pay_check AS pti,
    months_on_job
FROM new_loans
JOIN loan_borrowers USING (loan_id)
JOIN loan_borrower_emails USING (loan_id)
JOIN loan_leads_window USING (loan_id)
JOIN loan_first_payments USING (loan_id)
JOIN loan_prior_day_delinquency USING (loan_id)
JOIN loan_bureau_inquiries USING (loan_id)
JOIN latest_risk_score USING (applicant_id)
