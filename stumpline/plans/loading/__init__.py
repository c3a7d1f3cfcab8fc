"""Load the match, ball and player files into their serving tables, and audit each load."""
