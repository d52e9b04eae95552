"""Jobs over the project tables; each takes a session and a data folder."""
