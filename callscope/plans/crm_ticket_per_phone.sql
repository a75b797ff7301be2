-- One CRM ticket per phone: the smallest non-NULL ticket.
SELECT phone1, min(ticketid) AS ticketid, count(*) AS crm_rows FROM crm WHERE phone1 IS NOT NULL GROUP BY phone1
