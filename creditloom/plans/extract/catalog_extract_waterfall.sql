-- uses: loan_feature_extract
SELECT
    coalesce(strftime(funding_date, '%Y-%m'), 'unknown') AS funding_month,
    CASE
        WHEN lower(rtrim(loan_type, ' ')) IS DISTINCT FROM 'new loan' THEN 'not_new'
        WHEN loan_status IS NULL THEN 'no_status'
        WHEN lower(rtrim(loan_status, ' ')) = 'cancelled' THEN 'cancelled'
        WHEN applicant_id IN (SELECT applicant_id FROM applicants) THEN 'extracted'
        ELSE 'no_applicant'
    END AS outcome,
    count(*) AS n_loans,
    count(*) FILTER (is_fpd = 1) AS n_defaults,
    coalesce(sum(funded_amount), 0)::DECIMAL(29, 4) AS funded_total,
    coalesce(sum(n_rows), 0)::BIGINT AS published_rows
FROM loans
LEFT JOIN (SELECT loan_id, count(*) AS n_rows FROM loan_feature_extract GROUP BY 1) USING (loan_id)
GROUP BY 1, 2
