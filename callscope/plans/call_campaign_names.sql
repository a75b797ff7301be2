-- Campaign name of every call (left lookup).
SELECT c.uniqueid, c.accountcode, c.campid, m.name AS campaign_name FROM calls c LEFT JOIN campaigns m ON c.campid = m.id
