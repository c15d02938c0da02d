-- Every center row with every service area of that center.
SELECT upper(trim(center.center_id, ' ')) AS center_id, trim(center.center_name, ' ') AS center_name,
    trim(center.region, ' ') AS region, organization_id,
    trim(center_address_line1 || ', ' || ifnull(center_address_line2 || ', ', '')
        || array_to_string([upper(word[1]) || word[2:] FOR word IN regexp_extract_all(
        lower(trim(center_city, ' ')), '(?s)(?:[^\s\pZ[:punct:]]|'')*.?')], '')
        || ', ' || upper(trim(center_state, ' ')) || ' ' || trim(center_zip_code, ' '), ' ') AS center_full_address,
    CASE WHEN center_status NOT IN ('ACTIVE', 'INACTIVE', 'PENDING', 'SUSPENDED', 'CLOSED') THEN 'OTHER'
        WHEN organization_id IS NOT NULL THEN ifnull(center_status, 'UNKNOWN') END AS center_status
FROM raw_catalog LEFT JOIN current_areas ON current_areas.center_id = upper(trim(center.center_id, ' '))
WHERE center.center_id IS NOT NULL
