-- Rows that can never pair: NULL account code or NULL timestamp.
SELECT 'calls' AS source_table, CASE WHEN accountcode IS NULL THEN 'accountcode' ELSE 'time' END AS reason,
       accountcode, callstartdate AS event_time, uniqueid AS ref
FROM calls WHERE accountcode IS NULL OR callstartdate IS NULL
UNION ALL
SELECT 'recordings', CASE WHEN accountcode IS NULL THEN 'accountcode' ELSE 'time' END,
       accountcode, eventdate, recfilename
FROM recordings WHERE accountcode IS NULL OR eventdate IS NULL
