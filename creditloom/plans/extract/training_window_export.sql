-- uses: loan_feature_extract
SELECT
    date_trunc('month', funding_date)::DATE AS funding_month,
    count(*) AS n_rows,
    count(DISTINCT loan_id) AS n_loans,
    count(DISTINCT loan_id) FILTER (is_fpd = 1) AS n_defaults,
    count(DISTINCT loan_id) FILTER (is_fatal = 1) AS n_fatal,
    coalesce(sum(funded_amount) FILTER (nth = 1), 0)::DECIMAL(29, 4) AS funded_total
FROM (SELECT *, row_number() OVER (PARTITION BY loan_id) AS nth FROM loan_feature_extract)
WHERE funding_date::DATE BETWEEN DATE '2021-09-20' AND DATE '2021-12-02'
GROUP BY ALL
