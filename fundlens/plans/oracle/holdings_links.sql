-- Download links of usable fund pages: button-class anchors outside comments
-- whose decoded href holds 'holdings' and the page's fund, made absolute.
WITH pages AS (
    SELECT fetch_id, fund,
           regexp_extract_all(regexp_replace(coalesce(body, ''), '(?s)<!--.*?-->', '', 'g'), '(?is)<a\b[^>]*>', 0) AS tags
    FROM site_pages WHERE kind = 'fund_page' AND status = 200 AND fund IS NOT NULL
),
anchors AS (
    SELECT fetch_id, fund, UNNEST(tags) AS tag, generate_subscripts(tags, 1) AS anchor_no FROM pages
),
attrs AS (
    SELECT fetch_id, fund, anchor_no,
           CASE WHEN regexp_matches(tag, '(?is)\sclass\s*=\s*"') THEN regexp_extract(tag, '(?is)\sclass\s*=\s*"([^"]*)"', 1)
                WHEN regexp_matches(tag, '(?is)\sclass\s*=\s*''') THEN regexp_extract(tag, '(?is)\sclass\s*=\s*''([^'']*)''', 1)
           END AS cls,
           replace(CASE WHEN regexp_matches(tag, '(?is)\shref\s*=\s*"') THEN regexp_extract(tag, '(?is)\shref\s*=\s*"([^"]*)"', 1)
                        WHEN regexp_matches(tag, '(?is)\shref\s*=\s*''') THEN regexp_extract(tag, '(?is)\shref\s*=\s*''([^'']*)''', 1)
                   END, '&amp;', '&') AS href
    FROM anchors
),
kept AS (
    SELECT fetch_id, fund, href,
           row_number() OVER (PARTITION BY fetch_id ORDER BY anchor_no) - 1 AS link_no,
           CASE WHEN starts_with(href, 'http') THEN href ELSE 'https://www.incomefunds.example' || href END AS url
    FROM attrs
    WHERE cls = 'elementor-button elementor-button-link elementor-size-sm'
      AND contains(href, 'holdings') AND contains(href, fund)
)
SELECT fetch_id, link_no::INTEGER AS link_no, fund, url,
       string_split(regexp_extract(url, '^(?:[a-zA-Z][a-zA-Z0-9+.-]*://[^/?#]*)?([^?#]*)', 1), '/')[-1] AS file_name
FROM kept
