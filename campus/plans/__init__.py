"""Report plans: each is a function of (spark, source, **parameters)."""
