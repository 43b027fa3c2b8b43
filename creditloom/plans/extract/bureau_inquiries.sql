-- The bureau's log rows, with the social number as it is compared.
SELECT
    inquiry_id,
    date_requested,
    try_cast(xml_in AS JSON) IS NULL AS is_invalid,
    regexp_replace(service_response_detail, '\{ADDRESS\}', '', 'gi') AS service_response_detail,
    if(json_type(ssn) IN ('OBJECT', 'ARRAY'), NULL, upper(rtrim(ssn ->> '$', ' '))) AS ssn_key
FROM (
    SELECT *, json_extract(try_cast(xml_in AS JSON), '$.DynamicRequestObject.ssn') AS ssn
    FROM service_inquiries
    WHERE service_id = 30
)
