-- Phones with several CRM rows.
SELECT phone1, count(*) AS crm_rows, count(DISTINCT ticketid) AS tickets, count(*) FILTER (WHERE ticketid IS NULL) AS null_tickets
FROM crm WHERE phone1 IS NOT NULL GROUP BY phone1 HAVING count(*) >= 2
