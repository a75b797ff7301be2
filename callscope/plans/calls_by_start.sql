-- All calls by ascending call start, NULL starts last.
SELECT uniqueid, accountcode, calltype, callduration, phonenumber, callstartdate, agentid, campid, dispoid, dnis FROM calls ORDER BY callstartdate ASC NULLS LAST
