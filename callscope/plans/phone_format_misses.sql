WITH listed AS (SELECT 'leads' AS list, t1 AS phone FROM language_history UNION ALL SELECT 'crm', phone1 FROM crm),
numbers AS (SELECT list, phone, right(regexp_replace(phone, '[^0-9]', '', 'g'), 10) AS number FROM listed),
phones AS (SELECT phonenumber, right(regexp_replace(phonenumber, '[^0-9]', '', 'g'), 10) AS number, count(*) AS calls FROM calls GROUP BY ALL)
SELECT n.list, p.phonenumber, p.calls, count(*) AS list_rows
FROM phones p JOIN numbers n ON n.number = p.number AND length(p.number) = 10
WHERE NOT EXISTS (SELECT 1 FROM listed l WHERE l.list = n.list AND l.phone = p.phonenumber)
GROUP BY n.list, p.phonenumber, p.calls
