-- Between two runs over the same warehouse, only the snapshots of a loan's rows can differ.
-- uses: loan_feature_extract
SELECT
    loan_id,
    CASE
        WHEN funding_date >= DATE '2021-11-26' THEN 'inserted'
        WHEN customer_id IN (
            SELECT customer_id FROM delinquency_snapshots
            WHERE snapshot_at::DATE IN (DATE '2021-11-25', DATE '2021-12-02')
        ) THEN 'updated'
        ELSE 'unchanged'
    END AS change_kind,
    n_rows, db_date, is_late
FROM (
    SELECT
        loan_id, customer_id, funding_date,
        count(*) AS n_rows, max(db_date) AS db_date, max(is_late) AS is_late
    FROM loan_feature_extract
    WHERE funding_date < DATE '2021-12-03'
    GROUP BY ALL
)
