-- Per phone: calls, lead-list rows and the rows the history match yields.
SELECT c.phonenumber, c.calls, coalesce(h.n, 0) AS history_rows, c.calls * greatest(coalesce(h.n, 0), 1) AS fanout
FROM (SELECT phonenumber, count(*) AS calls FROM calls WHERE phonenumber IS NOT NULL GROUP BY 1) c
LEFT JOIN (SELECT t1, count(*) AS n FROM language_history GROUP BY 1) h ON c.phonenumber = h.t1
