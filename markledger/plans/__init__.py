"""Multi-step jobs that read inputs, run operators and write the results."""
