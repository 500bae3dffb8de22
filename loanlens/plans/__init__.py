"""Jobs: each takes a session and the folder of extracts and returns a DataFrame."""
