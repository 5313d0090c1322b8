-- The first reason why each checkout request would fail.
-- Uses: dated_requests, target_cards, holdings_cleanse
WITH known AS (SELECT card_number FROM target_cards UNION SELECT patron_id::VARCHAR FROM patrons), tested AS (
    SELECT r.*, h.hseq,
           CASE WHEN NOT EXISTS (FROM known WHERE card_number = patron_barcode) THEN 'unknown_patron'
                WHEN h.hseq IS NULL THEN 'unknown_item'
                WHEN (lent_on <= due_on) IS NOT TRUE THEN 'bad_dates' END AS fault
    FROM dated_requests AS r LEFT JOIN (FROM holdings_cleanse WHERE status = 'kept') AS h USING (barcode)
)
SELECT file_name, rec_no, hseq, coalesce(fault, if(row_number() OVER latest_first = 1, 'ready', 'superseded')) AS status
FROM tested
WINDOW latest_first AS (PARTITION BY barcode, fault ORDER BY lent_on DESC, file_name DESC, rec_no DESC)
