SELECT DISTINCT ON (symbol, date) * FROM company_info_data
WHERE symbol IS NOT NULL AND date IS NOT NULL ORDER BY ALL DESC NULLS LAST
