-- The extract, keyed for preparation and scoring.
-- uses: loan_feature_extract
SELECT row_number() OVER () AS row_key, * FROM loan_feature_extract
