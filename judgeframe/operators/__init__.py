"""DataFrame -> DataFrame operators of the judge's data work."""
