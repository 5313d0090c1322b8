-- The checkout request of each readable line of the loan reports.
-- Uses: report_rows
SELECT file_name, rec_no, cell['PatronId'] AS patron_barcode, long_form AS barcode, cell['TransDate'] AS checkout_time,
       cell['DateDue'] AS due_date, 1 AS permit_override
FROM report_rows
WHERE kind = 'loans'
