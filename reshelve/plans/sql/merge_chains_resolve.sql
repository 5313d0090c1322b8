-- The end of each sub's chain of merges, walked one pointer at a time.
WITH RECURSIVE pointers AS (
    SELECT sub_id, min(lead_id) AS lead_id FROM record_merges WHERE lead_id <> sub_id GROUP BY ALL
), walks AS (
    SELECT sub_id, lead_id AS reached, [sub_id] AS passed FROM pointers
    UNION ALL
    SELECT w.sub_id, p.lead_id, list_append(w.passed, w.reached)
    FROM walks AS w JOIN pointers AS p ON p.sub_id = w.reached
    WHERE NOT list_contains(w.passed, w.reached)
)
SELECT p.sub_id, if(w.reached IS NULL, 'cycle', 'resolved') AS status, w.reached AS final_id,
       len(w.passed)::INTEGER AS hops, (SELECT count(*) FROM holdings WHERE egid = p.sub_id) AS n_holdings
FROM pointers AS p
LEFT JOIN (FROM walks WHERE reached NOT IN (SELECT sub_id FROM pointers)) AS w USING (sub_id)
