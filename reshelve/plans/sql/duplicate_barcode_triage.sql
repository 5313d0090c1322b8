-- Whether each holding with a repeated barcode is to be kept, dropped or relabelled.
-- Uses: holdings_cleanse
SELECT hseq, barcode, count(*) OVER twins AS n_rows,
       CASE WHEN hseq > min(hseq) OVER (PARTITION BY barcode, egid, label, location, price, create_date) THEN 'drop'
            WHEN count(DISTINCT (egid, label, location, price, create_date)) OVER twins > 1 THEN 'relabel'
            ELSE 'keep' END AS action
FROM holdings_cleanse JOIN holdings USING (hseq)
WHERE status = 'duplicate'
WINDOW twins AS (PARTITION BY barcode)
