-- The raw features of rows with a row_key, one row per feature.
-- uses: $rows
SELECT
    row_key,
    unnest(['bank_name', 'email_domain', 'pay_frequency', 'state_code', 'affiliate']) AS feature,
    unnest([bank_name, email_domain, pay_frequency, state_code, affiliate]) AS text,
    NULL::DOUBLE AS number
FROM $rows
UNION ALL
SELECT
    row_key,
    unnest(['age_of_customer', 'salary', 'months_on_job', 'funded_amount', 'acc_len', 'pti']),
    NULL,
    nullif(
        unnest([age_of_customer, salary, months_on_job, funded_amount, acc_len, pti]::DOUBLE[]),
        'NaN'::DOUBLE
    )
FROM $rows
