-- The refusal or the new circulation that each checkout request leads to in the target.
-- Uses: dated_requests, target_cards
WITH tested AS (
    SELECT r.*, if(len(users) = 1, users[1], NULL) AS usr, if(len(items) = 1, items[1], NULL) AS target_copy,
           CASE WHEN users IS NULL THEN 'unknown_patron' WHEN len(users) > 1 THEN 'ambiguous_patron'
                WHEN items IS NULL THEN 'unknown_item' WHEN len(items) > 1 THEN 'ambiguous_item'
                WHEN (lent_on <= due_on) IS NOT TRUE THEN 'bad_dates'
                WHEN items[1] IN (SELECT x.target_copy FROM circulations AS x WHERE x.checkin_time IS NULL)
                THEN 'already_out' END AS fault
    FROM dated_requests AS r
    LEFT JOIN (SELECT card_number, list(DISTINCT usr) AS users FROM target_cards GROUP BY ALL)
        ON card_number = patron_barcode
    LEFT JOIN (SELECT barcode, list(id) AS items FROM copies WHERE NOT deleted GROUP BY ALL) USING (barcode)
), decided AS (
    SELECT *, coalesce(fault, if(row_number() OVER latest_first = 1, 'checked_out', 'superseded')) AS status,
           status = 'checked_out' AS lent
    FROM tested
    WINDOW latest_first AS (PARTITION BY barcode, fault ORDER BY lent_on DESC, file_name DESC, rec_no DESC)
)
SELECT file_name, rec_no, status, usr, target_copy,
       CASE WHEN lent THEN (SELECT coalesce(max(id), 0) FROM circulations)
           + row_number() OVER (PARTITION BY lent ORDER BY lent_on, file_name, rec_no) END AS circulation_id,
       CASE WHEN lent THEN timezone('UTC', lent_on + TIME '00:00:00') END AS xact_start,
       CASE WHEN lent THEN timezone('UTC', due_on + TIME '23:59:59') END AS due_date,
       CASE WHEN lent THEN 1 END AS copy_status
FROM decided
