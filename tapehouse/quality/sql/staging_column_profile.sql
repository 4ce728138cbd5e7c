WITH cells AS (
    SELECT 'historical_data' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM historical_data)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'daily_data', * FROM (SELECT COLUMNS(*)::VARCHAR FROM daily_data)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'daily_quotes', * FROM (SELECT COLUMNS(*)::VARCHAR FROM daily_quotes)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'company_info_data', * FROM (SELECT COLUMNS(*)::VARCHAR FROM company_info_data)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'news_data', * FROM (SELECT COLUMNS(*)::VARCHAR FROM news_data)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
), declared AS (
    SELECT 'historical_data' AS table_name, column_name, column_type FROM (DESCRIBE historical_data)
    UNION ALL SELECT 'daily_data', column_name, column_type FROM (DESCRIBE daily_data)
    UNION ALL SELECT 'daily_quotes', column_name, column_type FROM (DESCRIBE daily_quotes)
    UNION ALL SELECT 'company_info_data', column_name, column_type FROM (DESCRIBE company_info_data)
    UNION ALL SELECT 'news_data', column_name, column_type FROM (DESCRIBE news_data)
)
SELECT table_name, column_name, count(cells.column_name) AS row_count, row_count - count(value) AS "nulls",
       count(*) FILTER (column_type = 'VARCHAR' AND value IN ('', 'None', '-')
                        OR column_type = 'DOUBLE' AND value IN ('nan', '-nan', 'inf', '-inf')) AS placeholders,
       count(*) FILTER (value <> trim(value, ' ')) AS padded
FROM declared LEFT JOIN cells USING (table_name, column_name) GROUP BY table_name, column_name
