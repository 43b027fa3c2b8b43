-- One row per release and feature, with the feature's fitted values.
-- uses: stored_releases
SELECT
    release_code,
    age,
    feature,
    json_exists(rare, feature) AS is_text,
    fills ->> feature AS fill,
    (rare -> feature -> 'frequent')::VARCHAR[] AS frequent,
    rare -> feature ->> 'mode' AS mode,
    (codes -> feature)::MAP(VARCHAR, DOUBLE) AS codes
FROM (SELECT *, unnest(json_keys(fills)) AS feature FROM stored_releases)
