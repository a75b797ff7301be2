-- Call start to the second and with microseconds.
SELECT callstartdate, strftime(callstartdate, '%Y-%m-%d %H:%M:%S') AS seconds_text, CASE WHEN strftime(callstartdate, '%f') = '000000' THEN strftime(callstartdate, '%Y-%m-%d %H:%M:%S') ELSE strftime(callstartdate, '%Y-%m-%d %H:%M:%S.%f') END AS full_text FROM calls
