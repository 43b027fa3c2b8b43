-- Each labelled application's score, once per dimension.
-- uses: latest_scores, prepared_of_applications
SELECT [dimension, segment] AS part, dimension, segment, is_fpd, p, score, predicted
FROM latest_scores
JOIN (
    SELECT row_key, feature AS dimension, category AS segment
    FROM prepared_of_applications
    WHERE age = 0 AND is_text
    UNION ALL
    SELECT input_id, 'month', coalesce(strftime(received_at, '%Y-%m'), 'unknown') FROM model_inputs
) USING (row_key)
WHERE is_fpd IN (0, 1)
