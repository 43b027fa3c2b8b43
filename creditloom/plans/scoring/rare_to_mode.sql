-- uses: prepared_of_applications
SELECT * EXCLUDE (n_replaced), n_replaced
FROM (
    PIVOT (
        SELECT
            row_key AS input_id,
            feature,
            if(is_rare, mode, category) AS label,
            (sum(is_rare::INT) OVER (PARTITION BY row_key))::INT AS n_replaced
        FROM prepared_of_applications
        WHERE age = 0
    )
    ON feature IN ('bank_name', 'email_domain', 'pay_frequency', 'state_code', 'affiliate')
    USING max(label)
)
