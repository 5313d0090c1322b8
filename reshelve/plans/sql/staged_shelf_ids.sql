-- A new id for each shelf that a kept or duplicate holding stands on.
-- Uses: holdings_cleanse, shelved_holdings
SELECT shelf,
       (SELECT greatest(max(location_id), 1) FROM lookups WHERE kind = 'copy_location')
           + row_number() OVER (ORDER BY shelf) AS location_id
FROM holdings_cleanse JOIN shelved_holdings USING (hseq)
WHERE status IN ('kept', 'duplicate') AND shelf IS NOT NULL
GROUP BY shelf
