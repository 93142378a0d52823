SELECT 'built' AS name, * FROM ({key_bytes|key_params=target_keys})
