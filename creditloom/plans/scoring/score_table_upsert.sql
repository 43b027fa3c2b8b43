-- uses: scores_of_applications
SELECT input_id, release_code, score, predicted, lead(score) OVER newest_first AS previous_score
FROM scores_of_applications
WHERE (age = 1 AND received_at < DATE '2021-11-01')
    OR (age = 0 AND coalesce(received_at >= DATE '2021-09-20', true))
WINDOW newest_first AS (PARTITION BY input_id ORDER BY age)
QUALIFY row_number() OVER newest_first = 1
