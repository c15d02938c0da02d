-- Everyone whom each participant can reach, one shared id at a time.
WITH RECURSIVE strong AS (
    FROM current_links WHERE match_confidence_score >= 0.8 AND participant_id IS NOT NULL
), ties AS MATERIALIZED (
    SELECT a.participant_id AS one, b.participant_id AS other
        FROM strong a JOIN strong b USING (ehr_id) WHERE ehr_id <> ''
    UNION
    SELECT a.participant_id, b.participant_id FROM strong a JOIN strong b USING (platform_id) WHERE platform_id <> ''
), reach AS (
    SELECT participant_id, participant_id AS reached FROM current_links WHERE participant_id IS NOT NULL
    UNION
    SELECT participant_id, other FROM reach JOIN ties ON one = reached
)
SELECT participant_id, min(reached) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY participant_id
