-- Calls of type exactly IN or OUT.
SELECT uniqueid, accountcode, calltype, callduration, phonenumber, callstartdate, agentid, campid, dispoid, dnis FROM calls WHERE calltype IN ('IN', 'OUT')
