-- Every recording with every call of its account on the same calendar day.
SELECT CAST(c.callstartdate AS DATE) AS report_day, c.uniqueid, c.accountcode, c.calltype, c.callduration, c.phonenumber, c.callstartdate, c.agentid, c.campid, c.dispoid, c.dnis, r.recfilename, r.eventdate
FROM recordings r
JOIN calls c ON r.accountcode = c.accountcode AND CAST(r.eventdate AS DATE) = CAST(c.callstartdate AS DATE)
