-- Each page's host, path and longest fitting rule, found by trying every rule. Reads `pages` and `url_rules`.
WITH addresses AS (
    SELECT
        row_number() OVER () AS serial,
        page_id,
        translate(
            regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
            'abcdefghijklmnopqrstuvwxyz'
        ) AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT a.page_id, a.host, a.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM addresses a
LEFT JOIN url_rules r ON ends_with('.' || a.host, '.' || r.host) AND starts_with(a.path, r.path)
QUALIFY row_number() OVER (
    PARTITION BY a.serial ORDER BY length(r.host || r.path) DESC, length(r.host) DESC, r.verdict = 'allow'
) = 1
