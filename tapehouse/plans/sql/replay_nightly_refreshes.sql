-- uses: bars, marked_deliveries
SELECT *, ((SELECT count(*) FROM bars) + sum(added) OVER (ORDER BY night))::BIGINT AS fact_rows
FROM (
    SELECT night, mark AS mark_before, count(*) AS arrived, count(*) FILTER (admitted) AS added,
           coalesce(max(date) FILTER (admitted), mark) AS mark_after
    FROM marked_deliveries GROUP BY night, mark
)
