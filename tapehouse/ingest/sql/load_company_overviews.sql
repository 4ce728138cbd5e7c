-- uses: overview_records
SELECT * EXCLUDE (payload_id, run_id, entry, is_faulty)
FROM overview_records
WHERE run_id NOT IN (SELECT run_id FROM overview_records WHERE is_faulty)
