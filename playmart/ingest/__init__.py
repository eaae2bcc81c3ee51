"""Jobs that populate and update the stored source tables."""
