"""Column functions: metrics, time rounding, text handling and ids."""
