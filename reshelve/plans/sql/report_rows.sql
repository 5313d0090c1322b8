-- Each readable data line as a map from column name to cell, with the long form of its item number.
-- Uses: report_lines, report_read
WITH named AS (
    SELECT file_name, rec_no, map(list(column_name), list(value)) AS cell
    FROM (FROM report_read QUALIFY column_no = max(column_no) OVER (PARTITION BY file_name, rec_no, column_name))
    GROUP BY ALL
)
SELECT file_name, rec_no, kind, cell,
       coalesce(if(kind = 'fines', replace(cell['CopyID'], ' ', ''), cell['CopyID']), '') AS item,
       coalesce(try_cast(regexp_extract(item, '^[\s\v]*([+-]?\d+)', 1) AS HUGEINT), 0) AS item_number,
       if(starts_with(item, '33577'), item, printf('33577%09d', item_number)) AS long_form
FROM named JOIN report_lines USING (file_name, rec_no)
