"""Reports on the fact tables and SCD2 histories. Each reads a directory of raw exports or a published lake."""
