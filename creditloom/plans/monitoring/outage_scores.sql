-- The latest release's scores with one feature missing.
-- uses: scores_of_outages
SELECT * FROM scores_of_outages WHERE age = 0
