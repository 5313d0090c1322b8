-- The distinct checkout requests once all report lines have arrived.
-- Uses: loan_migration
SELECT coalesce(patron_barcode, '') AS patron_barcode, barcode, coalesce(checkout_time, '') AS checkout_time,
       coalesce(due_date, '') AS due_date, count(*) AS n_lines, min(file_name) AS first_file
FROM loan_migration
GROUP BY ALL
