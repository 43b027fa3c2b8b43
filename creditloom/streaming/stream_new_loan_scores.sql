-- uses: scores_of_keyed_model_rows
SELECT loan_id, funding_date, release_code, score, predicted
FROM scores_of_keyed_model_rows
WHERE age = 0
