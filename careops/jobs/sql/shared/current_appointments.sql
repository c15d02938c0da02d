-- The newest row of each appointment.
SELECT appointment_id AS raw_id, * REPLACE (
        upper(trim(appointment_id, ' ')) AS appointment_id,
        upper(trim(participant_id, ' ')) AS participant_id,
        upper(trim(provider_id, ' ')) AS provider_id,
        upper(trim(center_id, ' ')) AS center_id,
        upper(trim(parent_appointment_id, ' ')) AS parent_appointment_id,
        upper(trim(appointment_status, ' ')) AS appointment_status,
        upper(trim(location_type, ' ')) AS location_type)
FROM raw_appointment
WHERE appointment_id IS NOT NULL AND participant_id IS NOT NULL AND scheduled_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY appointment_id ORDER BY _loaded_at DESC, _source_file DESC) = 1
