-- uses: latest_scores, scores_of_offer_trials
SELECT input_id, received_at, score, predicted, offer_percent, offer_amount, offer_score
FROM latest_scores
LEFT JOIN (
    SELECT input_id, offer_percent, funded_amount AS offer_amount, score AS offer_score
    FROM scores_of_offer_trials
    WHERE age = 0 AND predicted = 0
    QUALIFY offer_percent = max(offer_percent) OVER (PARTITION BY input_id)
) USING (input_id)
