"""Reading raw inputs and writing, loading and swapping tables."""
