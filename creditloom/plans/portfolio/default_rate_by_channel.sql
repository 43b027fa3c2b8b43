-- uses: distinct_new_loans, loan_first_payments
SELECT
    coalesce(source, '(all)') AS lead_source,
    coalesce(partner, '(all)') AS affiliate,
    coalesce(advert, '(all)') AS advertisement,
    count(*) AS n_loans,
    count(*) FILTER (is_fpd IN (0, 1)) AS n_labelled,
    count(*) FILTER (is_fpd = 1) AS n_fpd,
    count(*) FILTER (is_zpd = 1) AS n_zpd,
    count(*) FILTER (is_fatal = 1) AS n_fatal,
    n_fpd / nullif(n_labelled, 0) AS fpd_rate,
    sum(coalesce(funded_amount, 0))::DECIMAL(29, 4) AS funded_total
FROM (
    SELECT
        *,
        coalesce(upper(rtrim(lead_source, ' ')), '(none)') AS source,
        coalesce(upper(rtrim(affiliate, ' ')), '(none)') AS partner,
        coalesce(upper(rtrim(advertisement, ' ')), '(none)') AS advert
    FROM distinct_new_loans
    JOIN (SELECT DISTINCT loan_id, is_fatal FROM loan_first_payments) USING (loan_id)
)
GROUP BY ROLLUP (source, partner, advert)
HAVING count(*) > 0
