"""The named jobs, one module per input table family."""
