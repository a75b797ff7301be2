-- Every duration in the three manifest formats.
SELECT callduration,
       CASE WHEN callduration IS NULL THEN '00:00:00' ELSE (CASE WHEN CAST(floor(callduration / 86400.0) AS BIGINT) = 0 THEN '' WHEN abs(CAST(floor(callduration / 86400.0) AS BIGINT)) = 1 THEN CAST(CAST(floor(callduration / 86400.0) AS BIGINT) AS VARCHAR) || ' day, ' ELSE CAST(CAST(floor(callduration / 86400.0) AS BIGINT) AS VARCHAR) || ' days, ' END) || printf('%d:%02d:%02d', (callduration - CAST(floor(callduration / 86400.0) AS BIGINT) * 86400) // 3600, ((callduration - CAST(floor(callduration / 86400.0) AS BIGINT) * 86400) % 3600) // 60, (callduration - CAST(floor(callduration / 86400.0) AS BIGINT) * 86400) % 60) END AS elapsed,
       CASE WHEN callduration IS NULL OR callduration = 0 THEN '00:00:00' ELSE CASE WHEN callduration IS NULL THEN '00:00:00' ELSE (CASE WHEN CAST(floor(callduration / 86400.0) AS BIGINT) = 0 THEN '' WHEN abs(CAST(floor(callduration / 86400.0) AS BIGINT)) = 1 THEN CAST(CAST(floor(callduration / 86400.0) AS BIGINT) AS VARCHAR) || ' day, ' ELSE CAST(CAST(floor(callduration / 86400.0) AS BIGINT) AS VARCHAR) || ' days, ' END) || printf('%d:%02d:%02d', (callduration - CAST(floor(callduration / 86400.0) AS BIGINT) * 86400) // 3600, ((callduration - CAST(floor(callduration / 86400.0) AS BIGINT) * 86400) % 3600) // 60, (callduration - CAST(floor(callduration / 86400.0) AS BIGINT) * 86400) % 60) END END AS elapsed_or_zero,
       CASE WHEN callduration IS NULL THEN '00:00:00' ELSE printf('%02d:%02d:%02d', CAST(floor(callduration / 3600.0) AS BIGINT), (callduration - CAST(floor(callduration / 3600.0) AS BIGINT) * 3600) // 60, (callduration - CAST(floor(callduration / 3600.0) AS BIGINT) * 3600) % 60) END AS clock
FROM calls
