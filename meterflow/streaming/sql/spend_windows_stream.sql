SELECT * FROM {{key_spend_windows}}
