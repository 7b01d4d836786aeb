"""End-to-end batch jobs that read, transform, validate and write data."""
