"""Data quality checks and change histories that show what a load will refuse, update or leave unchanged."""
