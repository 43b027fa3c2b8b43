SELECT entity_id, response_id, risk_score, count(*) OVER (PARTITION BY entity_id) AS n_responses
FROM bureau_responses
WHERE entity_id IS NOT NULL AND rtrim(store_id, ' ') = '0001'
QUALIFY response_id = max(response_id) OVER (PARTITION BY entity_id)
