"""Table maintenance: merge corrections, repair reruns, reload seasons and track history."""
