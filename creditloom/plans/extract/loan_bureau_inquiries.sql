-- uses: bureau_inquiries
SELECT loan_id, inquiry_id, date_requested, service_response_detail
FROM loans
LEFT JOIN applicants USING (applicant_id)
LEFT JOIN bureau_inquiries ON ssn_key = upper(rtrim(replace(social, '-', ''), ' '))
