-- Every holding with the first location map entry for its location, as spelt there.
SELECT h.*, upper(trim(h.l_location, ' ')) AS location_key, m.entry_no IS NOT NULL AS mapped, m.shelf, m.mapped_to
FROM holdings AS h
LEFT JOIN (FROM lookups WHERE kind = 'location_map') AS m ON upper(m.name) = upper(trim(h.l_location, ' '))
QUALIFY row_number() OVER (PARTITION BY h.hseq ORDER BY m.entry_no) = 1
