SELECT * FROM config
