-- The same figures as a batch over all rows gives.
SELECT * FROM center_notification_days
