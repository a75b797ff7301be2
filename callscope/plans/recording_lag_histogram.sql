-- Same-account call/recording pairs per calendar-day gap.
SELECT CAST(CAST(r.eventdate AS DATE) - CAST(c.callstartdate AS DATE) AS INTEGER) AS day_gap, count(*) AS pairs
FROM calls c JOIN recordings r ON r.accountcode = c.accountcode
WHERE c.callstartdate IS NOT NULL AND r.eventdate IS NOT NULL
GROUP BY 1
