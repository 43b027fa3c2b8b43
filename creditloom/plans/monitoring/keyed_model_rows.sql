-- The loans' model rows, keyed for preparation and scoring.
-- uses: loan_model_rows
SELECT loan_id AS row_key, * FROM loan_model_rows
