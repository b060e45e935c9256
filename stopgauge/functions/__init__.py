"""Column expressions. Everything here works on one row at a time and starts no job."""
