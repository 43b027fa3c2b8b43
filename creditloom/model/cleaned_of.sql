-- Rows of (feature, text) with the text upper-cased and bank spellings merged where that applies.
-- uses: $rows
SELECT
    *,
    CASE
        WHEN feature <> 'bank_name' THEN NULL
        WHEN text ILIKE '%CHAS%' THEN 'CHASE'
        WHEN regexp_matches(upper(text), 'BANK OF AMERICA|BANKOF ?AMERICA') THEN 'BANK OF AMERICA'
        WHEN text ILIKE '%WELLS FARGO%' THEN 'WELLS FARGO'
        WHEN text ILIKE '%PNC%' THEN 'PNC'
        WHEN text ILIKE '%WACHOVIA%' THEN 'WACHOVIA'
        WHEN text ILIKE '%WOODFOREST%' THEN 'WOODFOREST NATIONAL BANK'
        WHEN text ILIKE '%CITI%' THEN 'CITI'
    END AS known_bank,
    coalesce(known_bank, if(feature IN ('bank_name', 'email_domain'), upper(text), text)) AS cleaned
FROM $rows
