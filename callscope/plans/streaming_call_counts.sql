-- Calls per call day and call type (NULLs form their own groups).
SELECT CAST(callstartdate AS DATE) AS call_day, calltype, count(*) AS calls FROM calls GROUP BY 1, 2
