-- The applications whose outcome is known.
-- uses: applications
SELECT * FROM applications WHERE is_fpd IN (0, 1)
