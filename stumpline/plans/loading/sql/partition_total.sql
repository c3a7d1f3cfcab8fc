SELECT record_id, match_id, inning, "over", ball, total_runs, runs_per_over FROM served_deliveries
