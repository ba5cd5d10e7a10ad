"""Models for imputing and validating values, trained and applied using aggregations and joins."""
