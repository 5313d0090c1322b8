-- What merging the kept holdings into the trial load does to each barcode.
-- Uses: holdings_cleanse, location_mapping
WITH exported AS (
    SELECT hseq, barcode, price, circ_modifier
    FROM holdings_cleanse JOIN location_mapping USING (hseq)
    WHERE status = 'kept' AND barcode IS NOT NULL
), trial AS (
    FROM copies WHERE circ_lib = 105 AND NOT deleted AND barcode IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY barcode ORDER BY id) = 1
)
SELECT barcode,
       CASE WHEN t.id IS NULL THEN 'insert'
            WHEN e.hseq IS NULL THEN 'retire'
            WHEN e.price IS DISTINCT FROM t.price OR e.circ_modifier IS DISTINCT FROM t.circ_modifier THEN 'update'
            ELSE 'same' END AS action,
       t.id AS copy_id, if(e.hseq IS NULL, t.price, e.price) AS price,
       if(e.hseq IS NULL, t.circ_modifier, e.circ_modifier) AS circ_modifier
FROM exported AS e FULL JOIN trial AS t USING (barcode)
