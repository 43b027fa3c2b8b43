-- uses: prepared_of_applications, prepared_of_request_records, edges_of_applications
WITH counts AS (
    SELECT
        request_month,
        feature,
        CASE
            WHEN is_text THEN category
            WHEN is_missing THEN 'missing'
            ELSE len([edge FOR edge IN coalesce(edges, []) IF edge < number])::VARCHAR
        END AS bin,
        count(*) AS n
    FROM (
        SELECT *, NULL::DATE AS request_month FROM prepared_of_applications
        UNION ALL
        SELECT served.*, date_trunc('month', date_requested)::DATE
        FROM prepared_of_request_records AS served JOIN request_records USING (row_key)
        WHERE date_requested IS NOT NULL
    )
    LEFT JOIN edges_of_applications USING (feature)
    WHERE age = 0
    GROUP BY 1, 2, 3
), shares AS (
    SELECT *, n / sum(n) OVER (PARTITION BY request_month, feature) AS share FROM counts
), compared AS (
    SELECT
        months.request_month,
        feature,
        served.n,
        greatest(served.share, 0.0001) AS s,
        greatest(baseline.share, 0.0001) AS b
    FROM (SELECT DISTINCT request_month, feature FROM counts WHERE request_month NOT NULL) AS months
    JOIN (SELECT DISTINCT feature, bin FROM counts) USING (feature)
    LEFT JOIN shares AS served USING (request_month, feature, bin)
    LEFT JOIN (SELECT * FROM shares WHERE request_month IS NULL) AS baseline USING (feature, bin)
)
SELECT request_month, feature, sum(n)::BIGINT AS n_records, sum((s - b) * ln(s / b)) AS psi
FROM compared
GROUP BY ALL
