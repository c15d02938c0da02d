-- The reach of each service area.
SELECT center_id, service_area_id,
    array_to_string([upper(word[1]) || word[2:] FOR word IN regexp_extract_all(
        lower(trim(service_area_name, ' ')), '(?s)(?:[^\s\pZ[:punct:]]|'')*.?')], '') AS service_area_name,
    upper(trim(service_area_type, ' ')) AS service_area_type, coverage_radius_miles, zip_codes_served,
    counties_served, upper(trim(state_served, ' ')) AS state_served
FROM current_areas
