"""End-to-end batch jobs that read from paths, chain operators and write their results."""
