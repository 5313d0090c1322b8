-- Every line of the loan and fine reports with its cells and its file's header; each is null if it does not parse.
WITH cut AS (
    SELECT file_name, rec_no, kind, line, concat(line, ',') AS text,
           regexp_extract_all(text, '"(?:[^"]|""|"[^",])*",|(?:[^",][^,]*)?,') AS pieces
    FROM export_records WHERE kind IN ('loans', 'fines')
), parsed AS (
    SELECT file_name, rec_no, kind, line,
           CASE WHEN array_to_string(pieces, '') = text
                THEN [if(piece[1] = '"', replace(piece[2:-3], '""', '"'), left(piece, -1)) FOR piece IN pieces]
           END AS cells
    FROM cut
)
SELECT l.*, h.cells AS header
FROM parsed AS l LEFT JOIN (FROM parsed WHERE rec_no = 2) AS h USING (file_name)
