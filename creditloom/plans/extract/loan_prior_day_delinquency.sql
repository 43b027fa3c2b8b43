SELECT
    loans.loan_id,
    snapshot_at AS db_date,
    current_period,
    due_date_days_late AS days_since_due_date,
    coalesce(due_date_days_late > 0, false)::INT AS is_late,
    last_balance AS db_last_balance,
    snapshots.loan_status AS db_loan_status
FROM loans
LEFT JOIN delinquency_snapshots AS snapshots
    ON snapshots.customer_id = loans.customer_id AND snapshot_at::DATE = DATE '2021-12-02'
