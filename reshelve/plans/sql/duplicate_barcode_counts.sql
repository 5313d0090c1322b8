-- The barcodes whose holdings are refused as duplicates.
-- Uses: holdings_cleanse
SELECT barcode, count(*) AS n_rows, count(DISTINCT egid) AS n_records, min(hseq) AS first_hseq
FROM holdings_cleanse JOIN holdings USING (hseq)
WHERE status = 'duplicate'
GROUP BY ALL
