-- uses: accepted_history
SELECT * FROM accepted_history
