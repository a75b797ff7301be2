-- Calls and distinct phone numbers per call day.
SELECT CAST(callstartdate AS DATE) AS call_day, count(*) AS calls, count(DISTINCT phonenumber) AS callers
FROM calls WHERE callstartdate IS NOT NULL GROUP BY 1
