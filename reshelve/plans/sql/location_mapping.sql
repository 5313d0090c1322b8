-- Each holding's shelf, its modifier in the target's spelling, and the id of the library's shelf of that name.
-- Uses: shelved_holdings
SELECT h.hseq, h.location_key, h.mapped, h.shelf, coalesce(m.name, h.mapped_to) AS circ_modifier,
       coalesce(s.location_id, 1) AS location
FROM shelved_holdings AS h
LEFT JOIN (FROM lookups WHERE kind = 'circ_modifier') AS m ON upper(m.name) = upper(h.mapped_to)
LEFT JOIN (FROM lookups WHERE kind = 'copy_location' AND owning_lib = 105) AS s ON s.name = h.shelf
QUALIFY row_number() OVER (PARTITION BY h.hseq ORDER BY m.entry_no, s.entry_no) = 1
