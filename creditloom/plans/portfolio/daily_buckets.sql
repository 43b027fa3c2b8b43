-- Each loan's delinquency bucket on each day on which it was seen.
SELECT loan_id, snapshot_at::DATE AS day, bucket_name
FROM delinquency_snapshots
WHERE loan_id IS NOT NULL AND snapshot_at IS NOT NULL AND bucket_name IS NOT NULL
WINDOW last_first AS (PARTITION BY loan_id, day ORDER BY snapshot_at DESC, bucket_name DESC)
QUALIFY row_number() OVER last_first = 1
