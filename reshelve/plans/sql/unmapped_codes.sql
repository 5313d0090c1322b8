-- The legacy codes that no worksheet covers, and the rows that carry them.
-- Uses: shelved_holdings, judged_patrons
WITH gaps (kind, code) AS (
    SELECT 'location', location_key FROM shelved_holdings WHERE NOT mapped
    UNION ALL
    SELECT 'modifier', h.mapped_to
    FROM shelved_holdings AS h
    ANTI JOIN (FROM lookups WHERE kind = 'circ_modifier') AS m ON upper(m.name) = upper(h.mapped_to)
    UNION ALL
    SELECT 'patron_type', l_profile FROM judged_patrons WHERE NOT has_profile
)
SELECT kind, code, count(*) AS n_rows FROM gaps WHERE code IS NOT NULL GROUP BY ALL
