"""Feature preparation fitted on training rows and applied to any table.

Fitted state (medians, quartiles, kept indicator levels) is small and
JSON-serialisable; it is computed by distributed aggregations and applied as
plain column expressions.
"""
