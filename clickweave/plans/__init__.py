"""Jobs that answer one question each, from input tables to a DataFrame."""
