-- Pairs whose recording was logged the calendar day after the call started.
SELECT c.accountcode, c.uniqueid, c.callstartdate, r.recfilename, r.eventdate,
       CAST(floor(epoch_us(r.eventdate - c.callstartdate) / 1000000.0) AS BIGINT) AS lag_seconds
FROM calls c JOIN recordings r ON r.accountcode = c.accountcode
WHERE r.eventdate >= c.callstartdate
  AND CAST(r.eventdate AS DATE) = CAST(c.callstartdate AS DATE) + 1
