-- The newest row of each audit event, among the rows that the monthly runs take.
SELECT DISTINCT ON (audit_log_id) audit_log_id, participant_id, actor_id, action, event_category,
    format('{} {} {}{}', trim(actor_name, ' '),
        ifnull(['created', 'updated', 'deleted', 'viewed', 'approved', 'rejected'][action_no], 'performed action on'),
        entity_type, if(action = 'UPDATE', format(' ({})', ifnull(field_changed, 'field')), ''))
        AS event_description_ui,
    event_timestamp, event_timestamp::DATE AS event_date, is_phi_access, is_sensitive, _loaded_at AS updated_at
FROM (
    SELECT *, if(_source_file < '2023-12', 1, if(_source_file < '2024-01', 2, 3)) AS run_no
    FROM audit_events
    QUALIFY coalesce(_loaded_at > max(_loaded_at) OVER (
        ORDER BY run_no RANGE UNBOUNDED PRECEDING EXCLUDE GROUP), true)
)
ORDER BY _loaded_at DESC, _source_file DESC, raw_id DESC
