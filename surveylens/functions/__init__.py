"""Column-level functions: parsing delivered fields and formatting labels."""
