-- uses: daily_buckets
SELECT
    loan_id,
    min(day) AS valid_from,
    lead(min(day)) OVER (PARTITION BY loan_id ORDER BY min(day)) AS valid_to,
    bucket_name,
    count(*)::INT AS n_days
FROM (
    SELECT
        *,
        row_number() OVER (PARTITION BY loan_id ORDER BY day)
            - row_number() OVER (PARTITION BY loan_id, bucket_name ORDER BY day) AS island
    FROM daily_buckets
)
GROUP BY loan_id, bucket_name, island
