"""Data quality checks for the landed fetches, the stage and the vault."""
