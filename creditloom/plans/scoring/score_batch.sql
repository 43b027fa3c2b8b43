-- uses: prepare_features, latest_scores
SELECT input_id, received_at, prepare_features.* EXCLUDE (input_id), is_fpd, score, predicted
FROM prepare_features JOIN latest_scores USING (input_id)
