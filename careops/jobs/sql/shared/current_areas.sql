-- The newest row of each service area, with its utilisation in hundredths of a percent.
SELECT * REPLACE (
        upper(trim(organization_id, ' ')) AS organization_id,
        upper(trim(parent_organization_id, ' ')) AS parent_organization_id,
        upper(trim(center_id, ' ')) AS center_id,
        upper(trim(service_area_id, ' ')) AS service_area_id,
        upper(trim(accreditation_status, ' ')) AS accreditation_status,
        upper(trim(center_status, ' ')) AS center_status,
        upper(trim(contract_status, ' ')) AS contract_status),
    CASE WHEN enrollment_capacity > 0 THEN round(10000::BIGINT * enrolled_count / enrollment_capacity) END AS points,
    CASE WHEN nullif(enrollment_capacity, 0) IS NULL THEN 'UNKNOWN'
        WHEN enrollment_capacity <= enrolled_count THEN 'AT_CAPACITY'
        WHEN 9::BIGINT * enrollment_capacity <= 10::BIGINT * enrolled_count THEN 'NEAR_CAPACITY'
        WHEN enrollment_capacity <= 2::BIGINT * enrolled_count THEN 'MODERATE'
        ELSE 'LOW_UTILISATION' END AS fullness,
    (last_cms_audit_date >= DATE '2023-02-01') IS NOT TRUE AS cms_overdue,
    (last_state_audit_date >= DATE '2023-02-01') IS NOT TRUE AS state_overdue
FROM (SELECT service_area.*, record_no, _loaded_at FROM raw_catalog)
WHERE organization_id IS NOT NULL AND center_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY organization_id, center_id, service_area_id ORDER BY _loaded_at DESC, record_no DESC) = 1
