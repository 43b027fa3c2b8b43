SELECT
    customer_id,
    snapshot_at::DATE AS state_day,
    count(DISTINCT loan_id) AS n_loans,
    max(due_date_days_late) AS max_days_late,
    coalesce(max_days_late > 0, false)::INT AS is_late
FROM delinquency_snapshots
WHERE customer_id IS NOT NULL AND snapshot_at IS NOT NULL
GROUP BY customer_id, state_day
QUALIFY state_day = max(state_day) OVER (PARTITION BY customer_id)
