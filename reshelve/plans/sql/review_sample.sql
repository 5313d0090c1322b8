-- The 25 holdings of each shelf whose running number has the lowest hash.
-- Uses: shelved_holdings
SELECT hseq, shelf, (row_number() OVER (PARTITION BY shelf ORDER BY sha256(hseq::VARCHAR)))::INTEGER AS draw_no,
       count(*) OVER (PARTITION BY shelf) AS n_stratum, l_barcode, l_call_num
FROM shelved_holdings
QUALIFY draw_no <= 25
