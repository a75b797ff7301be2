-- Recordings of a call day with no call of their account starting that day.
SELECT CAST(r.eventdate AS DATE) AS report_day, r.accountcode, r.recfilename, r.eventdate
FROM recordings r
WHERE r.eventdate IS NOT NULL
  AND CAST(r.eventdate AS DATE) IN (SELECT CAST(callstartdate AS DATE) FROM calls WHERE callstartdate IS NOT NULL)
  AND NOT EXISTS (SELECT 1 FROM calls c WHERE c.accountcode = r.accountcode
                  AND CAST(c.callstartdate AS DATE) = CAST(r.eventdate AS DATE))
