-- The outcome of each checkout request in a rehearsal.
-- Uses: loan_migration
SELECT file_name, rec_no, coalesce(patron_barcode, '') <> '' AS ok,
       CASE WHEN ok THEN barcode || '>' || patron_barcode END AS response,
       CASE WHEN NOT ok THEN 'ValueError: the request names no patron' END AS error
FROM loan_migration
