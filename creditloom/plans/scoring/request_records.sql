-- The records of the accepted requests, keyed for preparation and scoring.
-- uses: request_bodies, request_values, validate_score_requests
SELECT
    row_number() OVER () AS row_key,
    inquiry_id,
    record_pos,
    date_requested,
    record['AgeOfCustomer']::DOUBLE AS age_of_customer,
    record['BankName'] AS bank_name,
    record['Salary']::DOUBLE AS salary,
    record['Email_Domain'] AS email_domain,
    record['Monthsonjob']::DOUBLE AS months_on_job,
    record['PayFrequency'] AS pay_frequency,
    record['FundedAmount']::DOUBLE AS funded_amount,
    record['AccLen']::DOUBLE AS acc_len,
    record['State'] AS state_code,
    record['Affiliate'] AS affiliate,
    record['PTI']::DOUBLE AS pti
FROM (
    SELECT inquiry_id, record_pos, map_from_entries(list((key, cell ->> '$'))) AS record
    FROM (
        SELECT inquiry_id, key, unnest(cells) AS cell, unnest(range(len(cells)))::INT AS record_pos
        FROM request_values JOIN validate_score_requests USING (inquiry_id)
        WHERE verdict = 'ok'
    )
    GROUP BY ALL
)
JOIN request_bodies USING (inquiry_id)
