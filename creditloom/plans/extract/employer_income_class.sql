-- uses: employer_classes
SELECT detail_id, flag_company_name FROM employer_classes
