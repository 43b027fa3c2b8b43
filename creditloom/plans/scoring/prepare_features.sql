-- uses: prepared_of_applications
PIVOT (SELECT row_key AS input_id, feature, prepared FROM prepared_of_applications WHERE age = 0)
ON feature IN (
    'age_of_customer', 'bank_name', 'salary', 'email_domain', 'months_on_job', 'pay_frequency',
    'funded_amount', 'acc_len', 'state_code', 'affiliate', 'pti'
)
USING max(prepared)
