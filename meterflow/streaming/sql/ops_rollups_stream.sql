SELECT * FROM {{ops_rollup_hourly}}
