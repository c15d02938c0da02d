"""Generic DataFrame operators that are independent of the care domain."""
