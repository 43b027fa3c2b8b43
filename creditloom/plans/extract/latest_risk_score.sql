SELECT applicant_id, response_id, risk_score
FROM applicants
LEFT JOIN bureau_responses ON entity_id = applicant_id AND rtrim(store_id, ' ') = '0001'
QUALIFY row_number() OVER (PARTITION BY applicant_id ORDER BY response_id DESC) = 1
