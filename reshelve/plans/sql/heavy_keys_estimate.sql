-- The records, barcodes and call numbers that at least 0.4% of the holdings have.
SELECT column_name, value, count(*) AS est_rows
FROM (
    SELECT unnest(['egid', 'l_barcode', 'l_call_num']) AS column_name,
           unnest([egid::VARCHAR, trim(l_barcode, ' '), trim(l_call_num, ' ')]) AS value
    FROM holdings
)
WHERE value IS NOT NULL
GROUP BY ALL
HAVING est_rows >= 0.004 * (SELECT count(*) FROM holdings)
