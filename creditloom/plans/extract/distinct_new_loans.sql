-- The new, non-cancelled loans with a known applicant, each once.
SELECT *
FROM loans
WHERE lower(rtrim(loan_type, ' ')) = 'new loan'
    AND lower(rtrim(loan_status, ' ')) <> 'cancelled'
    AND applicant_id IN (SELECT applicant_id FROM applicants)
