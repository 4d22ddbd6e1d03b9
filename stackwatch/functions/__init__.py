"""Row-level column expressions for formulas and rules."""
