-- The fines of each patron, and whether that patron is loaded.
-- Uses: valued_fines, report_rows, judged_patrons
SELECT if(trim(cell['PatronId'], ' ') <> '', cell['PatronId'], '') AS patron_barcode, count(*) AS n_fines,
       count(*) - count(owed) AS n_unreadable, coalesce(sum(owed), 0)::DECIMAL(18, 2) AS balance,
       coalesce(outcome, if(trim(cell['PatronId'], ' ') <> '', 'unknown', 'unattributed')) AS patron_status
FROM valued_fines
JOIN report_rows USING (file_name, rec_no)
LEFT JOIN (FROM judged_patrons WHERE is_newest) ON usrname = cell['PatronId']
WHERE map_keys(cell) IS DISTINCT FROM map_values(cell)
GROUP BY ALL
