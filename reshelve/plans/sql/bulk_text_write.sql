-- The bulk-load line of each holding.
SELECT hseq,
       array_to_string([
           text.replace('\', '\\').replace(chr(9), '\t').replace(chr(10), '\n').replace(chr(13), '\r')
           FOR text IN [egid::VARCHAR, hseq::VARCHAR, l_price, l_call_num, l_barcode, l_location, l_create_date]
       ].list_transform(lambda cell: coalesce(cell, '\N')), chr(9)) AS line
FROM holdings
