-- uses: distinct_new_loans
SELECT
    loan_id, customer_id, applicant_id, funded_amount, funding_date,
    coalesce(unnest(if(len(migration_types) > 0, migration_types, [NULL])), 'NL') AS migration_type,
    is_cycled, is_fpd, is_zpd, loan_type, lead_source, advertisement, affiliate,
    payload AS app_status,
    replace(social, '-', '') AS ssn,
    principal_paid, payments_amount
FROM distinct_new_loans
JOIN applicants USING (applicant_id)
LEFT JOIN registry ON kind = 'status' AND code = status_id
