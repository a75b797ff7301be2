-- Direction words printed for every call type.
SELECT calltype, CASE calltype WHEN 'OUT' THEN 'OUTBOUND' WHEN 'IN' THEN 'INBOUND' ELSE calltype END AS "callType" FROM calls
