-- uses: daily_buckets
SELECT
    earlier.day AS from_day,
    earlier.bucket_name AS from_bucket,
    coalesce(later.bucket_name, '(gone)') AS to_bucket,
    count(*) AS n_loans,
    n_loans / sum(n_loans) OVER (PARTITION BY from_day, from_bucket) AS roll_rate
FROM daily_buckets AS earlier
LEFT JOIN daily_buckets AS later ON later.loan_id = earlier.loan_id AND later.day = earlier.day + 7
WHERE earlier.day + 7 IN (SELECT day FROM daily_buckets)
GROUP BY from_day, from_bucket, to_bucket
