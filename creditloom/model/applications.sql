-- The applications, keyed for preparation and scoring.
SELECT input_id AS row_key, * FROM model_inputs
