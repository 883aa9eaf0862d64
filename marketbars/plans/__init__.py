"""Read-only reports and analytics that take DataFrames and return a DataFrame."""
