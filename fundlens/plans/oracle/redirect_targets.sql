-- The targetUrl constant of each usable intraday page's first script.
WITH pages AS (
    SELECT fetch_id,
           regexp_extract(regexp_replace(coalesce(body, ''), '(?s)<!--.*?-->', '', 'g'),
                          '(?is)<script\b[^>]*>(.*?)</script>', 1) AS script
    FROM site_pages WHERE kind = 'intraday_page' AND status = 200
)
SELECT fetch_id,
       CASE WHEN regexp_matches(script, 'const targetUrl = "([^"]+)"')
            THEN replace(regexp_extract(script, 'const targetUrl = "([^"]+)"', 1), '#038;', '&') END AS target_url,
       CASE WHEN NOT regexp_matches(script, 'const targetUrl = "([^"]+)"') THEN 'no_target' END AS reason
FROM pages
