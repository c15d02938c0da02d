-- Service areas summed up per organisation.
SELECT organization_id, count(DISTINCT center_id) AS total_centers,
    count(DISTINCT service_area_id) AS total_service_areas,
    sum(enrolled_count)::BIGINT AS total_enrolled, sum(enrollment_capacity)::BIGINT AS total_capacity,
    if(total_capacity <> 0, total_enrolled / total_capacity, NULL) AS utilization_rate,
    avg(quality_rating) AS avg_quality_rating,
    max(if(accreditation_status NOT IN ('ACCREDITED', 'PROVISIONAL', 'PENDING', 'EXPIRED', 'REVOKED'),
        'OTHER', ifnull(accreditation_status, 'UNKNOWN'))) AS accreditation_status,
    (min(accreditation_expiry_date) < DATE '2024-02-01') IS TRUE AS is_accreditation_expired_flag,
    bool_or(accreditation_expiry_date - DATE '2024-02-01' BETWEEN 0 AND 90) IS TRUE AS is_expiring_soon,
    bool_or(contract_status = 'ACTIVE') AS is_contract_active_flag,
    bool_or(cms_overdue) AS is_cms_audit_overdue_flag, bool_or(state_overdue) AS is_state_audit_overdue_flag
FROM current_areas
GROUP BY organization_id
