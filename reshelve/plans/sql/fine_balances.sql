-- The fines of each barcode, and the kept holding that has it.
-- Uses: valued_fines, holdings_cleanse
SELECT barcode, count(*) AS n_fines, count(*) - count(owed) AS n_unreadable,
       coalesce(sum(owed), 0)::DECIMAL(18, 2) AS balance, hseq
FROM valued_fines LEFT JOIN (FROM holdings_cleanse WHERE status = 'kept') USING (barcode)
GROUP BY barcode, hseq
