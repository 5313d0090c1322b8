-- The data lines that do not parse or do not fit their header.
-- Uses: report_lines
SELECT file_name, rec_no,
       CASE WHEN header IS NULL THEN 'no_header' WHEN cells IS NULL THEN 'unclosed_quote'
            WHEN len(cells) < len(header) THEN 'short' WHEN len(cells) > len(header) THEN 'long' END AS problem,
       len(cells)::INTEGER AS n_cells, len(header)::INTEGER AS n_expected, line
FROM report_lines
WHERE rec_no > 2 AND problem IS NOT NULL
