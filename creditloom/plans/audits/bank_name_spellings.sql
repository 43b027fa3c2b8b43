-- uses: cleaned_of_bank_accounts
SELECT
    text AS spelling,
    cleaned AS canonical_name,
    known_bank IS NOT NULL AS rule_matched,
    n_accounts,
    n_accounts / sum(n_accounts) OVER (PARTITION BY cleaned) AS share_of_canonical
FROM cleaned_of_bank_accounts
