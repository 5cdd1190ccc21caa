"""Reports: each is a function of (TableSet, Config) returning a DataFrame."""
