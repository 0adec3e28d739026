WITH routed AS (
    SELECT *, coalesce(nullif(trim(requested_model, ' '), ''), model) AS asked,
           coalesce(nullif(trim(upstream_model, ' '), ''), asked) AS served,
           coalesce(nullif(trim(inbound_endpoint, ' '), ''), 'unknown') AS inbound,
           coalesce(nullif(trim(upstream_endpoint, ' '), ''), 'unknown') AS outbound
    FROM {{measured_usage}}
),
labelled AS (
    SELECT *, unnest(['requested_model', 'upstream_model', 'model_path',
                      'inbound_endpoint', 'upstream_endpoint', 'endpoint_path', 'group']) AS dimension,
           unnest([asked, served, asked || ' -> ' || served,
                   inbound, outbound, inbound || ' -> ' || outbound, coalesce(group_id, 0)::VARCHAR]) AS value
    FROM routed
)
SELECT dimension, value, if(dimension = 'group', coalesce(g.name, ''), '') AS group_name,
       count(*) AS requests, sum(tokens)::BIGINT AS tokens, sum(total_cost)::DECIMAL(30,10) AS total_cost,
       sum(actual_cost)::DECIMAL(30,10) AS actual_cost, sum(account_cost) AS account_cost
FROM labelled l LEFT JOIN service_groups g ON g.id = l.group_id
GROUP BY ALL
