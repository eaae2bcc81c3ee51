"""Dashboard analytics beyond the core metrics."""
