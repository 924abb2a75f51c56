"""Plan building blocks and the end-to-end jobs."""
