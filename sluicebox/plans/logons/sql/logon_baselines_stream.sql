SELECT * FROM {{logon_baselines}}
