SELECT fetch_id, fund, kind, url, status, status = 200 AS usable FROM site_pages
