"""Reading the stored tables and writing job outputs."""
