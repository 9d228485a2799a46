"""Transform a dump's tables into standardized measurements, matrices, profiles and item views."""
