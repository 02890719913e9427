"""Stateless DataFrame operators: cohort building, recoding, cleaning, quantiles and profiling."""
