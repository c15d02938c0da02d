-- Runs of sightings in which a participant is active at one center.
SELECT participant_id, taken_at AS valid_from, lead(taken_at) OVER person AS valid_to, spell.center_id,
    CASE WHEN lead(spell) OVER person IS NOT NULL THEN 'changed' WHEN valid_to IS NOT NULL THEN 'deleted' END
        AS end_reason
FROM (
    SELECT participant_id, taken_at,
        CASE WHEN upper(trim(program_status, ' ')) = 'ACTIVE' THEN struct_pack(center_id) END AS spell
    FROM participant_sightings
    QUALIFY spell IS DISTINCT FROM lag(spell) OVER (PARTITION BY participant_id ORDER BY taken_at)
)
WINDOW person AS (PARTITION BY participant_id ORDER BY taken_at)
QUALIFY spell IS NOT NULL
