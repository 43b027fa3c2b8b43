-- uses: scores_of_request_records
SELECT inquiry_id, record_pos, 1 - p AS prob_good, p AS prob_default, score
FROM scores_of_request_records
WHERE age = 0
