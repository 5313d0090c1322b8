-- The shapes of the holdings' prices, barcodes and dates.
SELECT column_name,
       coalesce(regexp_replace(regexp_replace(value, '[A-Za-z]+', 'A', 'g'), '[0-9]', '9', 'g'), 'null') AS pattern,
       count(*) AS n_rows, count(DISTINCT value) AS n_distinct, min(value) AS example
FROM (
    SELECT unnest(['l_price', 'l_barcode', 'l_create_date']) AS column_name,
           unnest([l_price, l_barcode, l_create_date]) AS value
    FROM holdings
)
GROUP BY ALL
