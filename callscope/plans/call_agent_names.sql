-- Agent name of every call (left lookup).
SELECT c.uniqueid, c.accountcode, c.agentid, a.name AS agent_name FROM calls c LEFT JOIN agents a ON c.agentid = a.id
