SELECT * FROM unreconciled
