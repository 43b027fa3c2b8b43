-- Each scoring request once; body is null unless it is valid JSON.
SELECT DISTINCT inquiry_id, date_requested, try_cast(xml_in AS JSON) AS body
FROM service_inquiries
WHERE service_id = 52
