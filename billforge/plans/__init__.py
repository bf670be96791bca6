"""Jobs over a folder of billing tables: load, run the operators, return the result."""
