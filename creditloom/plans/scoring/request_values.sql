-- One row per request and feature key: its list of JSON values, in which an absent one is null.
-- uses: request_bodies
SELECT
    inquiry_id,
    key,
    key IN ('BankName', 'Email_Domain', 'PayFrequency', 'State', 'Affiliate') AS is_text,
    CASE
        WHEN json_type(body) = 'ARRAY'
            THEN [json_extract(record, key) FOR record IN json_extract(body, '$[*]')]
        WHEN json_exists(body, key) THEN json_extract(json_extract(body, key), '$[*]')
    END AS cells
FROM (
    SELECT *, unnest([
        'AgeOfCustomer', 'BankName', 'Salary', 'Email_Domain', 'Monthsonjob', 'PayFrequency',
        'FundedAmount', 'AccLen', 'State', 'Affiliate', 'PTI'
    ]) AS key
    FROM request_bodies
)
