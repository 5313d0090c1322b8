-- Each holding's record after one hop through the merge map.
SELECT hseq, egid, coalesce(min(lead_id), egid) AS record, coalesce(min(lead_id) <> egid, false) AS moved
FROM holdings LEFT JOIN record_merges ON sub_id = egid
GROUP BY hseq, egid
