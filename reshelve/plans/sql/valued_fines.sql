-- Each fine with its amount as a number, null if that is not a valid price.
-- Uses: fines_report
SELECT *, trim(replace(replace(amount, ',', ''), 'p$', ''), ' ') AS bare,
       CASE WHEN regexp_full_match(bare, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
            THEN try_cast(round(try_cast(bare AS DECIMAL(38, 18)), 2) AS DECIMAL(8, 2)) END AS owed
FROM fines_report
