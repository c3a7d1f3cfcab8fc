"""Run history reports on load volumes, failures and their causes, and missed notifications."""
