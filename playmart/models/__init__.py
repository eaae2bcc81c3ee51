"""Machine learning models trained on listening behaviour."""
