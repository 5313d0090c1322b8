-- The target's shelves, and after them the shelves that the library needs and lacks.
-- Uses: shelved_holdings
WITH shelves AS (FROM lookups WHERE kind = 'copy_location'), missing AS (
    SELECT shelf FROM shelved_holdings WHERE shelf IS NOT NULL EXCEPT SELECT name FROM shelves WHERE owning_lib = 105
)
SELECT owning_lib, name, false AS is_new, location_id FROM shelves
UNION ALL
SELECT 105, shelf, true, (SELECT greatest(max(location_id), 1) FROM shelves) + row_number() OVER (ORDER BY shelf)
FROM missing
