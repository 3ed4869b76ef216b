"""Data sources and storage: schemas, exports, landing files and published tables."""
