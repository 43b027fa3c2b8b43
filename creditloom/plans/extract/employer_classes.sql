-- Each employer record with its income class.
SELECT
    detail_id,
    place_of_employ,
    work_department,
    CASE
        WHEN regexp_matches(place, '^ssi|ssi$|^social|disab|retire') THEN 1
        WHEN regexp_matches(lower(work_department), '^ssi|^social|diab|^retire') THEN 1
        WHEN regexp_matches(place, 'no income|unemploy|^(|na|n/a)$') THEN 2
        WHEN contains(place, 'self') THEN 3
        ELSE 4
    END AS flag_company_name
FROM (SELECT *, lower(rtrim(place_of_employ, ' ')) AS place FROM borrower_details)
WHERE kind = 'employer'
