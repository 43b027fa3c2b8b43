-- uses: latest_scores
WITH dated AS (
    SELECT *, date_trunc('month', received_at)::DATE AS received_month
    FROM latest_scores
    WHERE received_at IS NOT NULL
), bands AS (
    SELECT received_month, received_at, nth, (band = nth)::INT AS is_in
    FROM (SELECT *, unnest(range(10)) AS nth FROM dated)
), stability AS (
    SELECT received_month, sum((s - b) * ln(s / b)) AS psi
    FROM (SELECT received_month, nth, greatest(avg(is_in), 0.0001) AS s FROM bands GROUP BY ALL)
    JOIN (
        SELECT nth, greatest(avg(is_in), 0.0001) AS b
        FROM bands
        WHERE received_at < DATE '2021-09-20'
        GROUP BY ALL
    ) USING (nth)
    GROUP BY ALL
)
SELECT
    received_month,
    count(*) AS n_rows,
    avg(score) AS mean_score,
    median(score) AS median_score,
    avg(predicted) AS predicted_rate,
    psi
FROM dated LEFT JOIN stability USING (received_month)
GROUP BY ALL
