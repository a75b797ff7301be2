-- Every call with every language lead row of its phone, or one NULL match.
SELECT c.uniqueid, c.phonenumber, h.leadid, h.shard, h.t1 FROM calls c LEFT JOIN language_history h ON c.phonenumber = h.t1
