WITH parts AS (
    SELECT
        page_id,
        translate(
            regexp_extract(ifnull(url, ''), '://([^/?#]*)', 1), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        ) AS host,
        regexp_extract(ifnull(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
),
rules (site, start) AS (
    VALUES ('org', '/'), ('example.org', '/es/'), ('example.org', '/en/1'), ('com', '/fr/'), ('com', '/de/')
)
SELECT *, (
    SELECT arg_max(site || start, length(site || start)) FROM rules
    WHERE ends_with('.' || host, '.' || site) AND starts_with(path, start)
) AS rule
FROM parts
