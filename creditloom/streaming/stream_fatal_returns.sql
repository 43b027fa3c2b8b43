SELECT loan_id, customer_id, funded_amount, count(*) AS fatal_returns, min(code) AS lowest_code
FROM loans
JOIN (SELECT *, upper(rtrim(return_code, ' ')) AS code FROM loan_payments) USING (loan_id)
WHERE period_number = 1 AND code NOT IN ('R01', 'R99', 'R09')
GROUP BY ALL
