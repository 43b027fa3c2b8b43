-- uses: distinct_new_loans
SELECT
    as_of,
    count(loan_id) AS n_loans,
    count(day) AS n_matched,
    count(*) FILTER (is_late) AS n_late,
    coalesce(sum(funded_amount) FILTER (is_late), 0)::DECIMAL(29, 4) AS late_funded
FROM (SELECT DATE '2021-11-02' + unnest(range(32))::INT AS as_of)
LEFT JOIN distinct_new_loans AS loan ON funding_date < as_of
LEFT JOIN (
    SELECT customer_id, snapshot_at::DATE AS day, bool_or(due_date_days_late > 0) AS is_late
    FROM delinquency_snapshots
    GROUP BY ALL
) AS seen ON seen.customer_id = loan.customer_id AND day = as_of - 1
GROUP BY as_of
