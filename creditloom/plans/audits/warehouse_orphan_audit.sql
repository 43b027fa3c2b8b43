WITH addresses AS (
    SELECT * FROM borrower_details WHERE kind = 'address'
), checked(key_column, key, is_known) AS (
    SELECT 'loans.applicant_id', applicant_id,
        applicant_id IN (SELECT applicant_id FROM applicants) FROM loans
    UNION ALL
    SELECT 'leads.applicant_id', applicant_id,
        applicant_id IN (SELECT applicant_id FROM applicants) FROM leads
    UNION ALL
    SELECT 'bureau_responses.entity_id', entity_id,
        entity_id IN (SELECT applicant_id FROM applicants) FROM bureau_responses
    UNION ALL
    SELECT 'loans.customer_id', customer_id,
        customer_id IN (SELECT customer_id FROM borrowers) FROM loans
    UNION ALL
    SELECT 'borrower_links.customer_id', customer_id,
        customer_id IN (SELECT customer_id FROM borrowers) FROM borrower_links
    UNION ALL
    SELECT 'delinquency_snapshots.customer_id', customer_id,
        customer_id IN (SELECT customer_id FROM borrowers) FROM delinquency_snapshots
    UNION ALL
    SELECT 'loan_payments.loan_id', loan_id,
        loan_id IN (SELECT loan_id FROM loans) FROM loan_payments
    UNION ALL
    SELECT 'borrower_links.detail_id', detail_id,
        detail_id IN (SELECT detail_id FROM borrower_details WHERE kind = links.kind)
    FROM borrower_links AS links
    UNION ALL
    SELECT 'applicants.status_id', status_id,
        status_id IN (SELECT code FROM registry WHERE kind = 'status') FROM applicants
    UNION ALL
    SELECT 'borrowers.pay_frequency_type_id', pay_frequency_type_id,
        pay_frequency_type_id IN (SELECT code FROM registry WHERE kind = 'pay_frequency')
    FROM borrowers
    UNION ALL
    SELECT 'borrower_details.state_id', state_id,
        state_id IN (SELECT code FROM registry WHERE kind = 'state') FROM addresses
    UNION ALL
    SELECT 'borrower_details.resident_type_id', resident_type_id,
        resident_type_id IN (SELECT code FROM registry WHERE kind = 'resident_type') FROM addresses
)
SELECT
    key_column,
    count(checked.key_column) AS n_rows,
    n_rows - count(key) AS n_null,
    count(key) FILTER (NOT is_known) AS n_orphans,
    count(DISTINCT key) FILTER (NOT is_known) AS n_orphan_keys
FROM unnest([
    'loans.applicant_id', 'leads.applicant_id', 'bureau_responses.entity_id', 'loans.customer_id',
    'borrower_links.customer_id', 'delinquency_snapshots.customer_id', 'loan_payments.loan_id',
    'borrower_links.detail_id', 'applicants.status_id', 'borrowers.pay_frequency_type_id',
    'borrower_details.state_id', 'borrower_details.resident_type_id'
]) AS audited(key_column)
LEFT JOIN checked USING (key_column)
GROUP BY key_column
