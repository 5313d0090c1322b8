-- Each group's live records, other libraries' copies of them, and the incoming holdings.
-- Uses: live_members
WITH held AS (
    SELECT m.metarecord, c.circ_lib
    FROM live_members AS m JOIN call_numbers AS n ON n.record = m.source JOIN copies AS c ON c.call_number = n.id
    WHERE NOT c.deleted AND c.circ_lib <> 105
)
SELECT id,
       (SELECT count(*) FROM live_members WHERE metarecord = g.id) AS n_records,
       (SELECT count(*) FROM held WHERE metarecord = g.id) AS n_copies,
       (SELECT count(DISTINCT circ_lib) FROM held WHERE metarecord = g.id) AS n_libraries,
       (SELECT count(*) FROM live_members JOIN holdings ON egid = source WHERE metarecord = g.id) AS n_incoming
FROM metarecords AS g
