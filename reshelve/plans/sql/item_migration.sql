-- The staged copy of each kept holding.
-- Uses: holdings_cleanse, location_mapping, merged_ids_remap, call_numbers_build, staged_shelf_ids
WITH taken AS (SELECT id FROM copies UNION ALL SELECT target_copy FROM circulations)
SELECT hseq, (SELECT coalesce(max(id), 0) FROM taken) + row_number() OVER (ORDER BY hseq) AS id, h.barcode, h.price,
       h.create_date, h.age_protect, m.shelf, m.circ_modifier, r.record, h.label, coalesce(n.id, -1) AS call_number,
       coalesce(s.location_id, 1) AS location, 105 AS circ_lib, 1::BIGINT AS creator, 1::BIGINT AS editor,
       2 AS loan_duration, 2 AS fine_level
FROM holdings_cleanse AS h
JOIN location_mapping AS m USING (hseq)
JOIN merged_ids_remap AS r USING (hseq)
LEFT JOIN call_numbers_build AS n ON n.label = h.label AND n.record = r.record
LEFT JOIN staged_shelf_ids AS s ON s.shelf = m.shelf
WHERE h.status = 'kept'
