-- The call numbers that some copy uses.
SELECT n.id, n.label, n.record, n.owning_lib, count(*) AS n_copies
FROM call_numbers AS n JOIN copies AS c ON c.call_number = n.id
GROUP BY ALL
