-- Stored responses with status exactly 200.
SELECT page_id, site_id, category_id, url, fetched_at AT TIME ZONE 'UTC' AS fetched_at, html
FROM web_pages WHERE status = 200
