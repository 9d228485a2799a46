"""Reports, audits and models on top of the standardized data."""
