"""Structured Streaming forms of the suppression list, the activation cohorts and the audience."""
