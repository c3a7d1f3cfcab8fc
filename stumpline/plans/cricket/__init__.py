"""Cricket statistics, computed from the deduplicated feeds with corrections applied."""
