"""Rating models: fitting, tuning, scoring and saving."""
