-- Notifications per center and day.
SELECT * FROM center_notification_days
