"""Column expression helpers. None of them performs I/O or triggers a shuffle."""
