"""Generic DataFrame operators, parameterized by column name and free of groundwater-specific logic."""
