-- The risk of each participant.
SELECT * FROM participant_risks
