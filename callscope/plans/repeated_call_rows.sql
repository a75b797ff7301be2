-- Call rows written more than once, with their number of copies.
SELECT uniqueid, accountcode, calltype, callduration, phonenumber, callstartdate, agentid, campid, dispoid, dnis, count(*) AS copies FROM calls GROUP BY ALL HAVING count(*) >= 2
