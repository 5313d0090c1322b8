-- The staged and the quarantined holdings once all have arrived.
-- Uses: holdings_cleanse
SELECT hseq, barcode, status FROM holdings_cleanse WHERE status IN ('kept', 'duplicate')
