-- The newest row of each audit event, whenever it arrived.
SELECT DISTINCT ON (audit_log_id) audit_log_id, participant_id, actor_id, action, event_category, entity_type,
    entity_id, event_timestamp, event_timestamp::DATE AS event_date, is_phi_access, is_sensitive,
    _loaded_at AS updated_at
FROM audit_events
ORDER BY _loaded_at DESC, _source_file DESC, raw_id DESC
