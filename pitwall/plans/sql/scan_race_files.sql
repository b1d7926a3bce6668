-- Race files of the archive layout with source, championship, season and round.
SELECT path,
       CASE WHEN starts_with(name, 'API') THEN 'API' ELSE 'WIKI' END AS source,
       regexp_extract(path, '^data/([^/]+)/([^/]+)/([^/]+)$', 1) AS series,
       TRY_CAST(CASE WHEN regexp_matches(regexp_extract(path, '^data/([^/]+)/([^/]+)/([^/]+)$', 2), '^[0-9]+$')
                     THEN regexp_extract(path, '^data/([^/]+)/([^/]+)/([^/]+)$', 2) END AS INTEGER) AS season,
       TRY_CAST(CASE WHEN regexp_matches(split_part(name, '_', 2), '^[0-9]+$') THEN split_part(name, '_', 2) END AS INTEGER) AS round,
       name
FROM (SELECT path, regexp_extract(path, '^data/([^/]+)/([^/]+)/([^/]+)$', 3) AS name FROM race_files)
WHERE starts_with(name, 'API') OR starts_with(name, 'WIKI')
