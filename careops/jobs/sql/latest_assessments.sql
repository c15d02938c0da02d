-- The assessment in force for each participant.
SELECT * FROM scores_in_force
