WITH newest AS (
    SELECT *
    FROM borrower_links LEFT JOIN borrower_details USING (kind, detail_id)
    WHERE is_enabled = 1
    WINDOW newest_first AS (PARTITION BY customer_id, kind ORDER BY detail_id DESC NULLS LAST)
    QUALIFY row_number() OVER newest_first = 1
)
SELECT
    borrowers.customer_id,
    job.salary, job.place_of_employ, job.work_department, job.years_on_job,
    job.employer_months_on_job,
    job.years_on_job * 12 + job.employer_months_on_job AS months_on_job,
    residence.payload AS residence_type,
    state.payload AS state_code,
    bank.bank_name, bank.acc_len_year, bank.acc_len_month,
    coalesce(bank.acc_len_year, 0) * 12 + coalesce(bank.acc_len_month, 0) AS acc_len
FROM borrowers
LEFT JOIN newest AS job ON job.customer_id = borrowers.customer_id AND job.kind = 'employer'
LEFT JOIN newest AS home ON home.customer_id = borrowers.customer_id AND home.kind = 'address'
LEFT JOIN newest AS bank ON bank.customer_id = borrowers.customer_id AND bank.kind = 'bank'
LEFT JOIN registry AS state ON state.kind = 'state' AND state.code = home.state_id
LEFT JOIN registry AS residence
    ON residence.kind = 'resident_type' AND residence.code = home.resident_type_id
