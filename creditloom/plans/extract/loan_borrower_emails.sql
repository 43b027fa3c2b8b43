-- uses: borrower_emails
SELECT
    loan_id,
    payload AS pay_frequency,
    dob,
    (year(funding_date) - year(dob))::INT AS age_of_customer,
    email_address,
    email_domain
FROM loans
LEFT JOIN borrowers USING (customer_id)
LEFT JOIN borrower_emails USING (customer_id)
LEFT JOIN registry ON kind = 'pay_frequency' AND code = pay_frequency_type_id
