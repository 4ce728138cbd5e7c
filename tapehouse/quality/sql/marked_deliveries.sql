-- Each delivered bar with the date mark that it meets on its night.
-- uses: bars
WITH marks AS (
    SELECT night, (SELECT max(date) FROM bars) AS first_mark,
           (SELECT max(date) FROM incoming_bars WHERE received_at::DATE < night) AS delivered_before
    FROM (SELECT DISTINCT received_at::DATE AS night FROM incoming_bars)
)
SELECT arrival_id, symbol, date, night,
       CASE WHEN first_mark IS NOT NULL THEN greatest(first_mark, delivered_before) END AS mark,
       coalesce(date > mark, false) AS admitted
FROM incoming_bars JOIN marks ON received_at::DATE = night
