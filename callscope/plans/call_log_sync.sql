SELECT "rowid", changeid, changed_at, uniqueid, accountcode, calltype, callduration, phonenumber, callstartdate, agentid, campid, dispoid, dnis
FROM (SELECT *, max(changeid) OVER (PARTITION BY "rowid") AS newest FROM call_changes)
WHERE changeid = newest AND op IS DISTINCT FROM 'D'
