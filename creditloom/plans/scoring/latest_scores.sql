-- The applications as the latest release scores them.
-- uses: scores_of_applications
SELECT *, 'all' AS part FROM scores_of_applications WHERE age = 0
