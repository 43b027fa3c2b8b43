-- The number of bank accounts per spelling of the bank's name.
SELECT 'bank_name' AS feature, bank_name AS text, count(*) AS n_accounts
FROM borrower_details
WHERE kind = 'bank' AND bank_name IS NOT NULL
GROUP BY bank_name
