-- Calls of any non-NULL type except exactly IN.
SELECT uniqueid, accountcode, calltype, callduration, phonenumber, callstartdate, agentid, campid, dispoid, dnis FROM calls WHERE calltype <> 'IN'
