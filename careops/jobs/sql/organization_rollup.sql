-- Each organisation's family, found one generation at a time.
WITH RECURSIVE parents AS (
    SELECT DISTINCT ON (organization_id) organization_id AS id, parent_organization_id AS parent
    FROM current_areas
    ORDER BY _loaded_at DESC, record_no DESC
), families AS (
    SELECT id AS head, id AS member FROM parents
    UNION
    SELECT head, id FROM families JOIN parents ON parent = member
)
SELECT head AS organization_id, count(DISTINCT member) AS family_organizations,
    count(DISTINCT center_id) AS family_centers,
    sum(enrolled_count)::BIGINT AS family_enrolled, sum(enrollment_capacity)::BIGINT AS family_capacity
FROM families JOIN current_areas ON current_areas.organization_id = member
GROUP BY head
