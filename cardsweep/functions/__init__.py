"""Scalar Column expressions: periods, money arithmetic, text and dates."""
