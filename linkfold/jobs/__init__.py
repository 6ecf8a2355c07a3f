"""End-to-end batch jobs that read inputs, run operators, write outputs and report results."""
