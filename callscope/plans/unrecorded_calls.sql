-- Calls of a day with no recording of their account logged that day.
SELECT CAST(c.callstartdate AS DATE) AS report_day, c.uniqueid, c.accountcode, c.calltype, c.callduration, c.phonenumber, c.callstartdate, c.agentid, c.campid, c.dispoid, c.dnis
FROM calls c
WHERE c.callstartdate IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM recordings r WHERE r.accountcode = c.accountcode
                  AND CAST(r.eventdate AS DATE) = CAST(c.callstartdate AS DATE))
