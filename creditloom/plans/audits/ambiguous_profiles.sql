SELECT
    customer_id,
    links.kind,
    count(DISTINCT detail_id) AS n_details,
    count(DISTINCT CASE links.kind
        WHEN 'employer' THEN json_array(salary, years_on_job * 12 + employer_months_on_job)
        WHEN 'address' THEN json_array(payload)
        ELSE json_array(bank_name, coalesce(acc_len_year, 0) * 12 + coalesce(acc_len_month, 0))
    END) AS n_variants,
    n_variants > 1 AS pick_matters
FROM borrowers
JOIN borrower_links AS links USING (customer_id)
LEFT JOIN borrower_details USING (kind, detail_id)
LEFT JOIN registry ON registry.kind = 'state' AND code = state_id
WHERE links.kind IN ('employer', 'address', 'bank') AND is_enabled = 1 AND detail_id IS NOT NULL
GROUP BY customer_id, links.kind
HAVING n_details > 1
