-- Every e-mail link of a known borrower, with its address and domain.
SELECT
    customer_id,
    detail_id,
    email_address,
    rtrim(regexp_replace(email_address, '^[^@]*@', ''), ' ') AS email_domain
FROM borrowers
JOIN borrower_links USING (customer_id)
LEFT JOIN borrower_details USING (kind, detail_id)
WHERE kind = 'email'
