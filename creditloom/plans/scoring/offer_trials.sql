-- Each predicted default once per smaller loan, keyed for preparation and scoring.
-- uses: latest_scores
SELECT
    row_number() OVER () AS row_key,
    offer_percent::INT AS offer_percent,
    model_inputs.* REPLACE (
        funded_amount * offer_percent / 100 AS funded_amount, pti * offer_percent / 100 AS pti
    )
FROM model_inputs, range(5, 100, 5) AS steps(offer_percent)
WHERE isfinite(funded_amount)
    AND funded_amount > 0
    AND input_id IN (SELECT input_id FROM latest_scores WHERE predicted = 1)
