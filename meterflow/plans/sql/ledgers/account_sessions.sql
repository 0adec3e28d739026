SELECT * FROM {{sessions_stream}}
