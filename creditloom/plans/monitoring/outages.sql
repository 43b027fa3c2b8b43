-- Every application once per feature, with that feature missing.
-- uses: model_features
SELECT
    row_number() OVER () AS row_key,
    input_id,
    is_fpd,
    part,
    if(part = alias(COLUMNS(* EXCLUDE (input_id, received_at, is_fpd, part))), NULL,
        COLUMNS(* EXCLUDE (input_id, received_at, is_fpd, part))) AS "\0"
FROM (SELECT *, unnest((SELECT list(feature) FROM model_features)) AS part FROM model_inputs)
