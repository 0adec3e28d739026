SELECT * FROM {{usage_trend}} WHERE granularity IN ('hour', 'day')
