SELECT record_id, player_id, result_margin, target_runs, target_overs FROM served_matches
