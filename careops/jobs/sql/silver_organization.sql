-- The capacity use, services and expiries of each service area.
SELECT organization_id, parent_organization_id, center_id, service_area_id,
    points / 10000 AS enrollment_utilisation_rate, fullness AS enrollment_capacity_status,
    eligible_population::BIGINT - enrolled_count AS eligible_not_enrolled_count,
    list_sum([false, transportation_available, meal_service_available, pharmacy_on_site, adult_day_care,
        home_care_available, inpatient_partnership]::INTEGER[])::INTEGER AS core_service_count,
    (accreditation_expiry_date - DATE '2024-02-01' BETWEEN 0 AND 90) IS TRUE AS is_accreditation_expiring_soon_flag,
    (contract_end_date - DATE '2024-02-01' BETWEEN 0 AND 90) IS TRUE AS is_contract_expiring_soon_flag,
    coverage_radius_miles, zip_codes_served, counties_served
FROM current_areas
