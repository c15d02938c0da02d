-- The newest row of each cleaned caregiver id.
FROM received_caregivers
QUALIFY row_number() OVER (PARTITION BY caregiver_id ORDER BY _loaded_at DESC, record_no DESC) = 1
