-- Each holding's matches among the library's existing call numbers.
SELECT hseq, count(c.id) AS n_matches,
       CASE count(c.id) WHEN 0 THEN 'missing' WHEN 1 THEN 'linked' ELSE 'ambiguous' END AS status,
       CASE count(c.id) WHEN 0 THEN -1 WHEN 1 THEN min(c.id) END AS call_number
FROM holdings AS h
LEFT JOIN (FROM call_numbers WHERE owning_lib = 105) AS c ON c.record = h.egid AND c.label = trim(h.l_call_num, ' ')
GROUP BY hseq
