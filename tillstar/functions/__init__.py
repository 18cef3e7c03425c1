"""Column expressions for lenient parsing, exact monetary arithmetic, calendar attributes and name formatting."""
