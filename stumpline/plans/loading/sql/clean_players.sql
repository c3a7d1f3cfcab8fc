SELECT * FROM served_players
