-- Calls that started on 2024-01-15.
SELECT uniqueid, accountcode, calltype, callduration, phonenumber, callstartdate, agentid, campid, dispoid, dnis FROM calls
WHERE callstartdate >= TIMESTAMP '2024-01-15 00:00:00' AND callstartdate < TIMESTAMP '2024-01-16 00:00:00'
