"""Business metrics computed from the source tables and from the warehouse."""
