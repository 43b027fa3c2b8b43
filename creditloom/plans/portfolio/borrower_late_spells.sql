WITH days AS (
    SELECT
        customer_id,
        snapshot_at::DATE AS day,
        max(due_date_days_late) AS days_late,
        coalesce(days_late > 0, false) AS is_late,
        list(loan_id) FILTER (due_date_days_late > 0) AS late_loans
    FROM delinquency_snapshots
    WHERE customer_id IS NOT NULL AND snapshot_at IS NOT NULL
    GROUP BY customer_id, day
), islands AS (
    SELECT
        *,
        max(day) OVER (PARTITION BY customer_id) AS last_seen,
        row_number() OVER (PARTITION BY customer_id ORDER BY day)
            - row_number() OVER (PARTITION BY customer_id, is_late ORDER BY day) AS island
    FROM days
)
SELECT
    customer_id,
    min(day) AS first_day,
    max(day) AS last_day,
    count(*)::INT AS n_days,
    max(days_late) AS max_days_late,
    list_unique(flatten(list(late_loans)))::BIGINT AS n_late_loans,
    max(last_seen) > max(day) AS cured
FROM islands
WHERE is_late
GROUP BY customer_id, island
