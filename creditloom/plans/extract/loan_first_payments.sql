SELECT
    loan_id,
    schedule_payment,
    return_code,
    count(*) FILTER (upper(rtrim(return_code, ' ')) NOT IN ('R01', 'R99', 'R09'))
        OVER (PARTITION BY loan_id) AS fatal_returns,
    (fatal_returns > 0)::INT AS is_fatal
FROM loans
LEFT JOIN (SELECT * FROM loan_payments WHERE period_number = 1) USING (loan_id)
