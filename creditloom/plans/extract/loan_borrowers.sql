-- Each loan with the features of its borrower; pay_check is what a payment is divided by.
-- uses: borrower_profile, employer_classes, loan_borrower_emails
SELECT
    loan_id,
    pay_frequency,
    age_of_customer,
    profile.* EXCLUDE (customer_id, acc_len),
    coalesce(acc_len, 0) AS acc_len,
    coalesce(flag_company_name, 4) AS flag_company_name,
    if(salary = 0, 1, salary::DOUBLE * 12 / MAP {
        'biweekly': 26, 'weekly': 52, 'monthly': 12, 'twice a month': 24
    }[lower(rtrim(pay_frequency, ' '))]) AS pay_check
FROM loans
JOIN (SELECT DISTINCT loan_id, pay_frequency, age_of_customer FROM loan_borrower_emails)
    USING (loan_id)
LEFT JOIN borrower_profile AS profile USING (customer_id)
LEFT JOIN (SELECT DISTINCT * EXCLUDE (detail_id) FROM employer_classes) AS classes
    ON classes.place_of_employ IS NOT DISTINCT FROM profile.place_of_employ
    AND classes.work_department IS NOT DISTINCT FROM profile.work_department
