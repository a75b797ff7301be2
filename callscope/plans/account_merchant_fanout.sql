-- Per account: calls, merchant lead rows, lists matched and combinations per call.
WITH per_list AS (SELECT accountcode, shard, count(*) AS n FROM merchant_history WHERE accountcode IS NOT NULL GROUP BY 1, 2),
m AS (SELECT accountcode, sum(n) AS merchant_rows, count(*) AS shards_matched, CAST(product(n) AS BIGINT) AS fanout FROM per_list GROUP BY 1)
SELECT c.accountcode, c.calls, coalesce(m.merchant_rows, 0) AS merchant_rows, coalesce(m.shards_matched, 0) AS shards_matched, coalesce(m.fanout, 1) AS fanout
FROM (SELECT accountcode, count(*) AS calls FROM calls WHERE accountcode IS NOT NULL GROUP BY 1) c
LEFT JOIN m USING (accountcode)
