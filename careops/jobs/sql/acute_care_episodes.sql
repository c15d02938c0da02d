-- Episodes, numbered by the gaps of more than a day before them.
WITH acute AS (
    SELECT *, visit_date::DATE AS day,
        coalesce(day - lag(day) OVER (PARTITION BY participant_id ORDER BY visit_date, raw_id) > 1, true) AS opens
    FROM current_visits
    WHERE location_type IN ('ER', 'HOSPITAL') AND visit_date IS NOT NULL
), episodes AS (
    SELECT participant_id, min(day) AS episode_start, max(day) AS episode_end,
        max(center_id) FILTER (opens) AS center_id, count(*) AS acute_visits
    FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY participant_id ORDER BY day) AS episode FROM acute)
    GROUP BY participant_id, episode
)
SELECT *,
    lead(episode_start) OVER (PARTITION BY participant_id ORDER BY episode_start) - episode_end AS days_to_next_episode,
    CASE WHEN days_to_next_episode <= 30 THEN 'RETURNED'
        WHEN episode_end + 30 >= DATE '2024-02-01' THEN 'PENDING' ELSE 'NO_RETURN' END AS outcome
FROM episodes
