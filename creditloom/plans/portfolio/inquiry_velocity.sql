-- uses: bureau_inquiries
WITH made AS (
    SELECT DISTINCT inquiry_id, ssn_key, date_requested AS made_at
    FROM bureau_inquiries
    WHERE ssn_key <> '' AND date_requested IS NOT NULL
)
SELECT
    own.inquiry_id,
    own.made_at AS date_requested,
    count(*) FILTER (earlier.made_at >= own.made_at - INTERVAL 24 HOURS) AS prior_1d,
    count(*) FILTER (earlier.made_at >= own.made_at - INTERVAL 720 HOURS) AS prior_30d,
    max(earlier.made_at) AS previous_at
FROM made AS own
LEFT JOIN made AS earlier ON earlier.ssn_key = own.ssn_key AND earlier.made_at < own.made_at
GROUP BY ALL
