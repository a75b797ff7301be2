-- Recordings logged in [2024-01-15, 2024-01-16).
SELECT accountcode, recfilename, eventdate FROM recordings
WHERE eventdate >= TIMESTAMP '2024-01-15 00:00:00' AND eventdate < TIMESTAMP '2024-01-16 00:00:00'
