-- Per fetch day, every file the download saves: holdings links of usable fund
-- pages and the redirect target of usable intraday pages, each once.
WITH pages AS (
    SELECT fetch_id, fetched_at::DATE AS fetch_day, fund,
           regexp_extract_all(regexp_replace(coalesce(body, ''), '(?s)<!--.*?-->', '', 'g'), '(?is)<a\b[^>]*>', 0) AS tags
    FROM site_pages WHERE kind = 'fund_page' AND status = 200 AND fund IS NOT NULL
),
anchors AS (SELECT fetch_day, fund, UNNEST(tags) AS tag FROM pages),
attrs AS (
    SELECT fetch_day, fund,
           CASE WHEN regexp_matches(tag, '(?is)\sclass\s*=\s*"') THEN regexp_extract(tag, '(?is)\sclass\s*=\s*"([^"]*)"', 1)
                WHEN regexp_matches(tag, '(?is)\sclass\s*=\s*''') THEN regexp_extract(tag, '(?is)\sclass\s*=\s*''([^'']*)''', 1)
           END AS cls,
           replace(CASE WHEN regexp_matches(tag, '(?is)\shref\s*=\s*"') THEN regexp_extract(tag, '(?is)\shref\s*=\s*"([^"]*)"', 1)
                        WHEN regexp_matches(tag, '(?is)\shref\s*=\s*''') THEN regexp_extract(tag, '(?is)\shref\s*=\s*''([^'']*)''', 1)
                   END, '&amp;', '&') AS href
    FROM anchors
),
links AS (
    SELECT fetch_day, fund, 'holdings' AS kind,
           CASE WHEN starts_with(href, 'http') THEN href ELSE 'https://www.incomefunds.example' || href END AS url
    FROM attrs
    WHERE cls = 'elementor-button elementor-button-link elementor-size-sm'
      AND contains(href, 'holdings') AND contains(href, fund)
),
scripts AS (
    SELECT fetched_at::DATE AS fetch_day,
           regexp_extract(regexp_replace(coalesce(body, ''), '(?s)<!--.*?-->', '', 'g'),
                          '(?is)<script\b[^>]*>(.*?)</script>', 1) AS script
    FROM site_pages WHERE kind = 'intraday_page' AND status = 200
),
targets AS (
    SELECT fetch_day, NULL::VARCHAR AS fund, 'intraday' AS kind,
           replace(regexp_extract(script, 'const targetUrl = "([^"]+)"', 1), '#038;', '&') AS url
    FROM scripts WHERE regexp_matches(script, 'const targetUrl = "([^"]+)"')
),
files AS (
    SELECT fetched_at::DATE AS fetch_day, fund, 'holdings' AS kind, arg_max({'s': status}, (fetched_at, fetch_id)).s AS file_status
    FROM site_pages WHERE kind = 'holdings_csv' GROUP BY ALL
)
SELECT DISTINCT fetch_day, fund, kind, url,
       CASE WHEN kind = 'holdings' THEN
           string_split(regexp_extract(url, '^(?:[a-zA-Z][a-zA-Z0-9+.-]*://[^/?#]*)?([^?#]*)', 1), '/')[-1] END AS file_name,
       file_status
FROM (SELECT * FROM links UNION ALL SELECT * FROM targets) LEFT JOIN files USING (fetch_day, fund, kind)
