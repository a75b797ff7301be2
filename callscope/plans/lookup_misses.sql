-- Ids used by calls without a row in their lookup table.
SELECT 'agent' AS lookup, agentid AS id, count(*) AS calls FROM calls
WHERE agentid IS NOT NULL AND agentid NOT IN (SELECT id FROM agents WHERE id IS NOT NULL) GROUP BY agentid
UNION ALL
SELECT 'campaign', campid, count(*) FROM calls
WHERE campid IS NOT NULL AND campid NOT IN (SELECT id FROM campaigns WHERE id IS NOT NULL) GROUP BY campid
UNION ALL
SELECT 'disposition', dispoid, count(*) FROM calls
WHERE dispoid IS NOT NULL AND dispoid NOT IN (SELECT id FROM dispositions WHERE id IS NOT NULL) GROUP BY dispoid
