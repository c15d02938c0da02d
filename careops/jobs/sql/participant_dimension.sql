-- Each participant as a single snapshot sees them.
SELECT participant_id, taken_at AS record_start_date, program_status, center_id, primary_diagnosis,
    preferred_language, disenrollment_date, address_line1, zip_code, phone_number
FROM participant_sightings
WHERE taken_at = DATE '2024-02-01'
