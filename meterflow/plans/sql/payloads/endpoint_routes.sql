WITH inbound_routes AS (
    SELECT status_code, coalesce(a.platform, 'unknown') AS supplier, trim(request_path, ' ') AS path,
           coalesce([p FOR p IN ['/v1/chat/completions', '/v1/messages', '/v1/images/generations', '/v1/images/edits',
                                 '/v1/responses', '/v1beta/models']
                     IF contains(path, replace(p, '/v1/images', '/images'))][1], path) AS inbound,
           rtrim(regexp_extract(path, '(?s)^.*/responses(.*)$', 1), '/') AS rest
    FROM exchanges LEFT JOIN accounts a ON a.id = account_id
)
SELECT supplier AS platform, inbound,
       CASE WHEN supplier = 'cirro' OR (supplier = 'dunlin' AND inbound = '/v1beta/models') THEN '/v1beta/models'
            WHEN supplier IN ('aster', 'dunlin') THEN '/v1/messages'
            WHEN supplier = 'borea' AND inbound NOT IN ('/v1/images/generations', '/v1/images/edits')
            THEN '/v1/responses' || if(rest LIKE '/%', rest, '')
            ELSE inbound END AS upstream,
       count(*) AS requests, count(*) FILTER (status_code >= 400) AS failures
FROM inbound_routes GROUP BY 1, 2, 3
