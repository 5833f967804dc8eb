"""Feature engineering for groundwater observations, organized into feature blocks."""
