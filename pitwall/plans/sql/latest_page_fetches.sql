-- Per url: fetch counts, failures, the fetch to use and the last status.
WITH ok AS (
  SELECT url, page_id, fetched_at, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) AS rn
  FROM wiki_pages WHERE status = 200 AND html IS NOT NULL
),
last AS (
  SELECT url, status, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) AS rn FROM wiki_pages
)
SELECT w.url, count(*) AS n_fetches,
       count(*) FILTER (WHERE w.status IS NULL OR w.status <> 200 OR w.html IS NULL) AS n_failed,
       any_value(ok.page_id) AS use_page_id, any_value(ok.fetched_at) AS use_fetched_at,
       any_value(last.status) AS last_status
FROM wiki_pages w
LEFT JOIN ok ON ok.url = w.url AND ok.rn = 1
LEFT JOIN last ON last.url = w.url AND last.rn = 1
GROUP BY w.url
