-- Every audit row, cleaned and classified.
SELECT audit_log_id AS raw_id, * EXCLUDE (action) REPLACE (
        upper(trim(audit_log_id, ' ')) AS audit_log_id,
        upper(trim(participant_id, ' ')) AS participant_id,
        upper(trim(actor_id, ' ')) AS actor_id,
        upper(trim(entity_type, ' ')) AS entity_type,
        upper(trim(entity_id, ' ')) AS entity_id,
        upper(trim(field_changed, ' ')) AS field_changed,
        is_phi_access IS TRUE AS is_phi_access, is_sensitive IS TRUE AS is_sensitive),
    list_position(['CREATE', 'UPDATE', 'DELETE', 'VIEW', 'APPROVE', 'REJECT'], upper(trim(action, ' '))) AS action_no,
    if(action_no IS NULL, 'OTHER', upper(trim(action, ' '))) AS action,
    coalesce(['write', 'write', 'write', 'read', 'workflow', 'workflow'][action_no], 'other') AS event_category
FROM raw_audit_log
