-- Every chain walked one supervisor at a time, until it ends or repeats.
WITH RECURSIVE staff AS (
    SELECT DISTINCT ON (caregiver_id) caregiver_id AS id, supervisor_id AS boss
    FROM received_caregivers
    ORDER BY _loaded_at DESC, record_no DESC
), walk AS (
    SELECT id AS start, id, boss, [id] AS seen FROM staff
    UNION ALL
    SELECT start, staff.id, staff.boss, list_append(seen, staff.id)
    FROM walk JOIN staff ON staff.id = walk.boss
    WHERE NOT list_contains(seen, staff.id)
), tops AS (
    SELECT start, id AS top, len(seen) - 1 AS links FROM walk ANTI JOIN staff ON staff.id = walk.boss
)
SELECT id AS caregiver_id, top AS top_supervisor_id, links::INTEGER AS depth, top IS NULL AS reaches_cycle,
    passing - 1 AS total_reports
FROM (SELECT id, count(*) AS passing FROM walk GROUP BY id) LEFT JOIN tops ON start = id
