-- uses: distinct_new_loans
WITH vintage_loans AS (
    SELECT
        loan_id,
        date_trunc('month', funding_date)::DATE AS funding_month,
        count(*) OVER (PARTITION BY funding_month) AS n_loans,
        (
            SELECT min(period_number) FROM loan_payments AS payments
            WHERE payments.loan_id = loan.loan_id AND period_number >= 1 AND return_code NOT NULL
        ) AS first_return
    FROM distinct_new_loans AS loan
    WHERE funding_date IS NOT NULL
)
SELECT
    funding_month,
    period_number,
    n_loans,
    count(DISTINCT loan_id) AS n_billed,
    count(DISTINCT loan_id) FILTER (first_return = period_number) AS n_first_returns,
    sum(n_first_returns) OVER (PARTITION BY funding_month ORDER BY period_number) / n_loans
        AS cumulative_rate
FROM vintage_loans JOIN loan_payments USING (loan_id)
WHERE period_number >= 1
GROUP BY funding_month, period_number, n_loans
