-- The number and value of kept holdings per shelf and modifier.
-- Uses: holdings_cleanse, shelved_holdings
SELECT shelf, mapped_to AS circ_modifier, count(*) AS n_items, count(price) AS n_priced,
       coalesce(sum(price), 0)::DECIMAL(18, 2) AS total_price, count(age_protect) AS n_protected
FROM holdings_cleanse JOIN shelved_holdings USING (hseq)
WHERE status = 'kept'
GROUP BY ALL
