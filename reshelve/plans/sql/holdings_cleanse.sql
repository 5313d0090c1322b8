-- Every holding with its parsed values and the first screen that refuses it.
WITH trimmed AS (
    SELECT hseq, trim(l_barcode, ' ') AS barcode, trim(l_call_num, ' ') AS label, trim(l_location, ' ') AS location,
           trim(replace(replace(l_price, ',', ''), 'p$', ''), ' ') AS amount, trim(l_create_date, ' ') AS day
    FROM holdings
), parsed AS (
    SELECT *,
           CASE WHEN barcode = '' THEN 'blank_barcode'
                WHEN location IN ('Book & Cassette', 'Large Print Books (Juvenile)', 'Magazines (Juvenile)',
                                  'Magnifying glass', 'Staff only') THEN 'refused_location' END AS refusal,
           CASE WHEN regexp_full_match(amount, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
                THEN try_cast(round(try_cast(amount AS DECIMAL(38, 18)), 2) AS DECIMAL(8, 2)) END AS price,
           CASE WHEN regexp_matches(day, '^0000|/0000$') THEN NULL
                WHEN regexp_full_match(day, '\d{4}-\d\d-\d\d') THEN try_strptime(day, '%Y-%m-%d')
                WHEN regexp_full_match(day, '\d{8}') THEN try_strptime(day, '%Y%m%d')
                WHEN regexp_full_match(day, '\d\d?/\d\d?/\d{4}') THEN try_strptime(day, '%m/%d/%Y')
           END::DATE AS create_date
    FROM trimmed
)
SELECT hseq,
       CASE WHEN refusal IS NOT NULL THEN refusal
            WHEN count(barcode) OVER (PARTITION BY barcode, refusal) > 1 THEN 'duplicate'
            ELSE 'kept' END AS status,
       barcode, label, location, price, price IS NULL AND coalesce(amount, '') <> '' AS bad_price, create_date,
       CASE WHEN create_date > DATE '2024-02-29' THEN 2 END AS age_protect
FROM parsed
