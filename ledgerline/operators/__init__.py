"""Generic DataFrame operators; none of them knows a retail column name."""
