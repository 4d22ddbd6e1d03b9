"""Reading inputs, saving outputs and staging intermediate tables."""
