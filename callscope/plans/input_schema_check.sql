-- Row count of every input table and its declared columns that are missing or carry another type.
WITH declared(table_name, column_name, data_type, pos) AS (
    VALUES ('calls', 'uniqueid', 'VARCHAR', 0),
           ('calls', 'accountcode', 'VARCHAR', 1),
           ('calls', 'calltype', 'VARCHAR', 2),
           ('calls', 'callduration', 'BIGINT', 3),
           ('calls', 'phonenumber', 'VARCHAR', 4),
           ('calls', 'callstartdate', 'TIMESTAMP', 5),
           ('calls', 'agentid', 'BIGINT', 6),
           ('calls', 'campid', 'BIGINT', 7),
           ('calls', 'dispoid', 'BIGINT', 8),
           ('calls', 'dnis', 'VARCHAR', 9),
           ('recordings', 'accountcode', 'VARCHAR', 0),
           ('recordings', 'recfilename', 'VARCHAR', 1),
           ('recordings', 'eventdate', 'TIMESTAMP', 2),
           ('agents', 'id', 'BIGINT', 0),
           ('agents', 'name', 'VARCHAR', 1),
           ('campaigns', 'id', 'BIGINT', 0),
           ('campaigns', 'name', 'VARCHAR', 1),
           ('dispositions', 'id', 'BIGINT', 0),
           ('dispositions', 'type', 'VARCHAR', 1),
           ('dispositions', 'name', 'VARCHAR', 2),
           ('crm', 'phone1', 'VARCHAR', 0),
           ('crm', 'ticketid', 'VARCHAR', 1),
           ('crm', 'status', 'VARCHAR', 2),
           ('crm', 'created_at', 'TIMESTAMP', 3),
           ('language_history', 'leadid', 'BIGINT', 0),
           ('language_history', 'shard', 'BIGINT', 1),
           ('language_history', 't1', 'VARCHAR', 2),
           ('language_history', 'entrydate', 'TIMESTAMP', 3),
           ('merchant_history', 'leadid', 'BIGINT', 0),
           ('merchant_history', 'shard', 'BIGINT', 1),
           ('merchant_history', 'accountcode', 'VARCHAR', 2),
           ('merchant_history', 'merchantid', 'VARCHAR', 3),
           ('merchant_history', 'entrydate', 'TIMESTAMP', 4)
),
actual AS (SELECT table_name, column_name, data_type FROM information_schema.columns),
counts AS (
    SELECT 'calls' AS table_name, count(*) AS rows FROM calls
    UNION ALL SELECT 'recordings' AS table_name, count(*) AS rows FROM recordings
    UNION ALL SELECT 'agents' AS table_name, count(*) AS rows FROM agents
    UNION ALL SELECT 'campaigns' AS table_name, count(*) AS rows FROM campaigns
    UNION ALL SELECT 'dispositions' AS table_name, count(*) AS rows FROM dispositions
    UNION ALL SELECT 'crm' AS table_name, count(*) AS rows FROM crm
    UNION ALL SELECT 'language_history' AS table_name, count(*) AS rows FROM language_history
    UNION ALL SELECT 'merchant_history' AS table_name, count(*) AS rows FROM merchant_history
)
SELECT d.table_name,
       c.rows,
       coalesce(string_agg(CASE WHEN a.column_name IS NULL THEN d.column_name END, ',' ORDER BY d.pos), '') AS missing,
       coalesce(string_agg(CASE WHEN a.column_name IS NOT NULL AND a.data_type <> d.data_type THEN d.column_name END, ',' ORDER BY d.pos), '') AS mistyped
FROM declared d
LEFT JOIN actual a ON a.table_name = d.table_name AND a.column_name = d.column_name
JOIN counts c ON c.table_name = d.table_name
GROUP BY d.table_name, c.rows
