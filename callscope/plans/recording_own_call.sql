SELECT r.accountcode, r.recfilename, r.eventdate, c.uniqueid, c.callstartdate
FROM (SELECT *, row_number() OVER () AS n FROM recordings) r
LEFT JOIN calls c ON c.accountcode = r.accountcode AND c.callstartdate <= r.eventdate
QUALIFY row_number() OVER (PARTITION BY r.n ORDER BY c.callstartdate DESC NULLS LAST, c.uniqueid DESC NULLS LAST) = 1
