"""Generic DataFrame transformations with no market-specific logic."""
