-- uses: accepted_history
SELECT * EXCLUDE (payload_id) FROM accepted_history
