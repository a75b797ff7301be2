-- The per-phone CRM ticket of every call; never adds rows.
SELECT c.uniqueid, c.phonenumber, t.ticketid
FROM calls c
LEFT JOIN (SELECT phone1, min(ticketid) AS ticketid FROM crm WHERE phone1 IS NOT NULL GROUP BY phone1) t
  ON c.phonenumber = t.phone1
