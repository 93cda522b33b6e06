"""Generic DataFrame operators, independent of the catalog. All are robust to key skew."""
