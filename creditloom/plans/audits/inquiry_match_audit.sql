-- uses: bureau_inquiries
SELECT
    date_trunc('month', date_requested)::DATE AS request_month,
    CASE
        WHEN is_invalid THEN 'invalid_json'
        WHEN ssn_key IS NULL THEN 'no_number'
        WHEN ssn_key IN (SELECT upper(rtrim(replace(social, '-', ''), ' ')) FROM applicants)
            THEN 'matched'
        WHEN regexp_replace(ssn_key, '[- ]', '', 'g')
            IN (SELECT upper(regexp_replace(social, '[- ]', '', 'g')) FROM applicants)
            THEN 'other_punctuation'
        ELSE 'unknown_number'
    END AS outcome,
    count(*) AS n_rows,
    count(DISTINCT ssn_key) AS n_numbers
FROM bureau_inquiries
GROUP BY 1, 2
