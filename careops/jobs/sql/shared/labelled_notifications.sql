-- Current notifications with their channel and status held to the vocabularies.
SELECT * REPLACE (
    if(channel NOT IN ('SMS', 'EMAIL', 'PHONE', 'IN_APP', 'PORTAL'),
        'OTHER', ifnull(channel, 'UNKNOWN')) AS channel,
    if(delivery_status NOT IN ('SENT', 'DELIVERED', 'FAILED', 'BOUNCED', 'READ'),
        'OTHER', ifnull(delivery_status, 'UNKNOWN')) AS delivery_status)
FROM current_notifications
