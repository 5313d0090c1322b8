-- One row per readable data line and header cell.
-- Uses: report_lines
SELECT file_name, rec_no, place::INTEGER AS column_no, header[place] AS column_name, cells[place] AS value
FROM (SELECT *, generate_subscripts(header, 1) AS place FROM report_lines WHERE rec_no > 2 AND cells IS NOT NULL)
