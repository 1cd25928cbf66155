"""Raw inputs: problem CSV exports and problem folder listings.

Both arrive as binary file listings ``(path, modification_time, length,
content)``, the shape of Spark's ``binaryFile`` source.
"""
