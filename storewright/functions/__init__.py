"""Scalar column functions: time parsing, money arithmetic, landing file names."""
