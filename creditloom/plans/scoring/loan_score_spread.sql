-- uses: extract_and_score
SELECT
    loan_id,
    count(*) AS n_rows,
    min(score) AS min_score,
    max(score) AS max_score,
    count(DISTINCT predicted) > 1 AS is_disputed
FROM extract_and_score
GROUP BY loan_id
