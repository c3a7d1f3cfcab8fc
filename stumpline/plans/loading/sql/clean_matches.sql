SELECT * FROM served_matches
