-- Each service and member of staff with all their registrations, of which the one in force is judged.
WITH services AS (
    SELECT 'clinical_visit' AS dataset, raw_id, participant_id, visit_date::DATE AS service_date,
            provider_id, caregiver_id
        FROM current_visits
    UNION ALL SELECT 'appointment', raw_id, participant_id, scheduled_date::DATE,
            provider_id, upper(trim(caregiver_id, ' '))
        FROM current_appointments WHERE appointment_status = 'COMPLETED'
    UNION ALL SELECT 'medication', raw_id, participant_id, prescribed_date, upper(trim(provider_id, ' ')), NULL
        FROM current_medications
), registrations AS (
    SELECT 'provider' AS role, upper(trim(provider.provider_id, ' ')) AS staff_id, *
        FROM raw_registry WHERE provider.provider_name IS NOT NULL
    UNION ALL SELECT 'caregiver', upper(trim(caregiver.caregiver_id, ' ')), * FROM raw_registry
)
FROM (
    SELECT dataset, raw_id, role, staff_id, participant_id, service_date,
        CASE WHEN record_no IS NULL THEN 'UNREGISTERED'
            WHEN role = 'provider' THEN CASE WHEN ifnull(provider.contract_start_date, 'infinity') > service_date
                OR provider.contract_end_date < service_date THEN 'CONTRACT_INACTIVE' END
            WHEN caregiver.hire_date > service_date OR caregiver.termination_date < service_date THEN 'NOT_EMPLOYED'
            WHEN caregiver.license_expiry_date < service_date THEN 'LICENSE_EXPIRED' END AS finding
    FROM (
        SELECT *, unnest(['provider', 'caregiver']) AS role, unnest([provider_id, caregiver_id]) AS staff_id
        FROM services
    )
    LEFT JOIN registrations USING (role, staff_id)
    WHERE staff_id IS NOT NULL AND service_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY dataset, raw_id, role ORDER BY
        CASE WHEN _loaded_at::DATE <= service_date THEN (_loaded_at, record_no) END DESC NULLS LAST,
        _loaded_at, record_no) = 1
)
WHERE finding IS NOT NULL
