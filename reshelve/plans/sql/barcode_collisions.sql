-- Kept holdings paired with the live copies that have their barcode.
-- Uses: holdings_cleanse
SELECT h.hseq, c.id AS copy_id, barcode, c.circ_lib
FROM holdings_cleanse AS h JOIN copies AS c USING (barcode)
WHERE h.status = 'kept' AND NOT c.deleted
