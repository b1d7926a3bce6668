-- Urls with two or more successful fetches whose html differs between them.
SELECT url, count(*) AS n_ok, count(DISTINCT html) AS n_versions,
       min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
FROM wiki_pages
WHERE status = 200 AND html IS NOT NULL
GROUP BY url
HAVING count(*) >= 2 AND count(DISTINCT html) >= 2
