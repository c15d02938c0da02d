-- The sightings that differ from the one before, each valid until the next such one.
SELECT participant_id, taken_at AS record_start_date,
    lead(taken_at) OVER (PARTITION BY participant_id ORDER BY taken_at) AS record_end_date,
    if(record_end_date IS NULL, 'CURRENT', 'HISTORICAL') AS record_status, tracked.*
FROM (
    SELECT participant_id, taken_at, struct_pack(program_status, center_id, primary_diagnosis, preferred_language,
        disenrollment_date, address_line1, zip_code, phone_number) AS tracked
    FROM participant_sightings
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY participant_id ORDER BY taken_at)
)
