WITH RECURSIVE details AS (
    SELECT *, lower(trim(email_address, ' ')) AS address
    FROM borrower_links JOIN borrower_details USING (kind, detail_id)
), identifiers AS MATERIALIZED (
    SELECT DISTINCT customer_id, min(customer_id) OVER (PARTITION BY identifier) AS first_holder
    FROM (
        SELECT customer_id, ['email', address] AS identifier
        FROM details
        WHERE kind = 'email' AND regexp_matches(address, '^[^@]+@.', 's')
        UNION ALL
        SELECT customer_id, ['bank', routing_num, account_num]
        FROM details
        WHERE kind = 'bank' AND routing_num IS NOT NULL AND account_num IS NOT NULL
        UNION ALL
        SELECT customer_id, ['social', regexp_replace(social, '[- ]', '', 'g')]
        FROM loans JOIN applicants USING (applicant_id)
        WHERE regexp_matches(social, '[^- ]')
    )
    JOIN borrowers USING (customer_id)
), links(near, far) AS MATERIALIZED (
    SELECT customer_id, first_holder FROM identifiers
    UNION
    SELECT first_holder, customer_id FROM identifiers
), reached(customer_id, origin) AS (
    SELECT customer_id, customer_id FROM borrowers
    UNION
    SELECT far, origin FROM reached JOIN links ON near = customer_id WHERE origin < far
)
SELECT
    customer_id,
    group_id,
    count(*) OVER (PARTITION BY group_id) AS group_size,
    coalesce(sum(n_defaults) OVER (PARTITION BY group_id), 0)::BIGINT AS group_defaults
FROM (SELECT customer_id, min(origin) AS group_id FROM reached GROUP BY ALL)
LEFT JOIN (SELECT customer_id, count(*) AS n_defaults FROM loans WHERE is_fpd = 1 GROUP BY ALL)
    USING (customer_id)
