-- uses: scores_of_applications
SELECT
    previous.band AS previous_band,
    latest.band AS latest_band,
    count(*) AS n_rows,
    count(*) FILTER (latest.is_fpd IN (0, 1)) AS n_labelled,
    count(*) FILTER (latest.is_fpd = 1) AS n_defaults,
    count(*) FILTER (previous.predicted <> latest.predicted) AS n_flipped,
    avg(previous.score) AS previous_mean,
    avg(latest.score) AS latest_mean
FROM scores_of_applications AS latest
JOIN scores_of_applications AS previous USING (input_id)
WHERE latest.age = 0 AND previous.age = 1
GROUP BY ALL
