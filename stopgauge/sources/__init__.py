"""Source file readers and table storage."""
