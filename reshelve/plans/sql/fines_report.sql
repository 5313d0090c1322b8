-- The barcode, note and amount of each readable line of the fine reports.
-- Uses: report_rows
SELECT file_name, rec_no, if(item IN ('', '0'), item, long_form) AS barcode,
       concat(cell['FineNote'], chr(10), array_to_string([
           detail || chr(10) FOR detail IN [cell['Title'], cell['Author'], cell['CallNumber'], cell['Isbn']]
           IF trim(detail, ' ') <> '' AND detail <> '0'
       ], '')) AS note,
       cell['OutstandingFine'] AS amount
FROM report_rows
WHERE kind = 'fines'
