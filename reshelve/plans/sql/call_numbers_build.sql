-- One new call number per label and known record of the kept holdings.
-- Uses: holdings_cleanse, merged_ids_remap
SELECT (SELECT coalesce(max(id), 0) FROM call_numbers) + row_number() OVER (ORDER BY label NULLS LAST, record) AS id,
       label, record, 105 AS owning_lib, 1::BIGINT AS creator, 1::BIGINT AS editor
FROM holdings_cleanse
JOIN merged_ids_remap USING (hseq)
SEMI JOIN record_entries ON record_entries.id = record
WHERE status = 'kept' AND record <> -1
GROUP BY label, record
