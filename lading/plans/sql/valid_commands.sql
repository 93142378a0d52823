SELECT * FROM ({checked_commands}) WHERE error IS NULL
