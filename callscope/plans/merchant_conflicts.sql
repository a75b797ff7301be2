-- Accounts whose merchant lists disagree, and the id the highest-priority list gives.
WITH v AS (SELECT DISTINCT accountcode, shard, merchantid FROM merchant_history WHERE accountcode IS NOT NULL),
per_list AS (SELECT accountcode, shard, count(merchantid) AS nvals, min(merchantid) AS minv FROM v GROUP BY 1, 2),
first_list AS (SELECT accountcode, min(shard) AS shard FROM per_list WHERE nvals > 0 GROUP BY 1),
ids AS (SELECT accountcode, count(DISTINCT merchantid) AS ids FROM v WHERE merchantid IS NOT NULL GROUP BY 1 HAVING count(DISTINCT merchantid) >= 2),
shards AS (SELECT accountcode, count(*) AS shards FROM per_list GROUP BY 1)
SELECT i.accountcode, i.ids, s.shards, CASE WHEN p.nvals = 1 THEN p.minv END AS winner
FROM ids i JOIN shards s USING (accountcode)
JOIN first_list f USING (accountcode)
JOIN per_list p ON p.accountcode = f.accountcode AND p.shard = f.shard
