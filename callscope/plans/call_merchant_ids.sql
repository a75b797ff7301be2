-- Every call joined with each of the ten merchant lists in turn; first non-NULL id in list order.
SELECT c.uniqueid, c.accountcode, coalesce(m0.merchantid, m1.merchantid, m2.merchantid, m3.merchantid, m4.merchantid, m5.merchantid, m6.merchantid, m7.merchantid, m8.merchantid, m9.merchantid) AS merchantid
FROM calls c
LEFT JOIN (SELECT accountcode, merchantid FROM merchant_history WHERE shard = 0) m0 ON m0.accountcode = c.accountcode
LEFT JOIN (SELECT accountcode, merchantid FROM merchant_history WHERE shard = 1) m1 ON m1.accountcode = c.accountcode
LEFT JOIN (SELECT accountcode, merchantid FROM merchant_history WHERE shard = 2) m2 ON m2.accountcode = c.accountcode
LEFT JOIN (SELECT accountcode, merchantid FROM merchant_history WHERE shard = 3) m3 ON m3.accountcode = c.accountcode
LEFT JOIN (SELECT accountcode, merchantid FROM merchant_history WHERE shard = 4) m4 ON m4.accountcode = c.accountcode
LEFT JOIN (SELECT accountcode, merchantid FROM merchant_history WHERE shard = 5) m5 ON m5.accountcode = c.accountcode
LEFT JOIN (SELECT accountcode, merchantid FROM merchant_history WHERE shard = 6) m6 ON m6.accountcode = c.accountcode
LEFT JOIN (SELECT accountcode, merchantid FROM merchant_history WHERE shard = 7) m7 ON m7.accountcode = c.accountcode
LEFT JOIN (SELECT accountcode, merchantid FROM merchant_history WHERE shard = 8) m8 ON m8.accountcode = c.accountcode
LEFT JOIN (SELECT accountcode, merchantid FROM merchant_history WHERE shard = 9) m9 ON m9.accountcode = c.accountcode
