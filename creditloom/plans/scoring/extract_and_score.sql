-- uses: scores_of_extract_rows
SELECT loan_id, is_fpd, email_domain, bank_name, pti, score, predicted
FROM scores_of_extract_rows
WHERE age = 0
