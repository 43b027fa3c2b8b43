-- The eleven features, and which of them are text.
SELECT
    feature,
    feature IN ('bank_name', 'email_domain', 'pay_frequency', 'state_code', 'affiliate') AS is_text
FROM unnest([
    'age_of_customer', 'bank_name', 'salary', 'email_domain', 'months_on_job', 'pay_frequency',
    'funded_amount', 'acc_len', 'state_code', 'affiliate', 'pti'
]) AS names(feature)
