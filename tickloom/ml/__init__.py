"""Feature engineering, models and evaluation. Everything is fitted on training data only."""
