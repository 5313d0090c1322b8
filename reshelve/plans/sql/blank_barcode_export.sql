-- The CSV record of each holding without a barcode: the defaults of a copy, then the legacy columns.
SELECT hseq,
       concat(hseq, ',,,,,2024-08-31 00:00:00+00,2024-08-31 00:00:00+00,,0,1,,,,t,f,f,t,0.00,,,,,,,,t,f,f,,,t,,,',
              egid, ',', hseq, ',',
              array_to_string([
                  CASE WHEN regexp_matches(text, '^$|[,"\r\n]') THEN '"' || replace(text, '"', '""') || '"'
                       ELSE coalesce(text, '') END
                  FOR text IN [trim(l_price, ' '), trim(l_call_num, ' '), '', trim(l_location, ' '), l_create_date]
              ], ',')) AS line
FROM holdings
WHERE trim(l_barcode, ' ') = ''
