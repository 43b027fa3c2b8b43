-- uses: request_bodies, score_requests
SELECT
    date_requested::DATE AS request_day,
    count(DISTINCT inquiry_id) AS n_requests,
    count(*) - count(score) AS n_rejected,
    count(score) AS n_records,
    count(*) FILTER (prob_default > 0.5) AS n_predicted,
    avg(score) AS mean_score
FROM request_bodies LEFT JOIN score_requests USING (inquiry_id)
WHERE date_requested IS NOT NULL
GROUP BY ALL
