"""Column expressions shared by the analyses: calendar arithmetic, exact
rounding and the normal-distribution statistics behind the intervals and tests."""
