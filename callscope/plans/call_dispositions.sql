-- Outcome type and name of every call (left lookup).
SELECT c.uniqueid, c.accountcode, c.dispoid, d.type AS disposition_type, d.name AS disposition_name
FROM calls c LEFT JOIN dispositions d ON c.dispoid = d.id
