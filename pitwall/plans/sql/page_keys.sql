-- Season and slug of every distinct url with its number of fetches.
SELECT url,
       TRY_CAST(nullif(regexp_extract(url, '/([0-9]{4})_', 1), '') AS INTEGER) AS season,
       regexp_extract(url, '[^/]*$') AS slug,
       count(*) AS n_fetches
FROM wiki_pages GROUP BY url
