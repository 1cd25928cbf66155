"""judgeframe: an online judge's data work as Spark DataFrame jobs.

The package keeps a judge's relational store (users, challenges, tests,
solutions, completions) as Parquet tables and runs the judge's data work
over them set-at-a-time: importing problem CSV exports and problem folders,
catalog and history queries, grading recorded program outputs, applying
change feeds, and checking the store's integrity.

Subpackages:
    functions  -- Column expressions (trimming, matching, lenient parsing, labels)
    sources    -- raw inputs: problem CSV files and problem folder listings
    operators  -- DataFrame -> DataFrame operators (catalog, grading, changes, ...)
    plans      -- jobs over a table folder: read tables, run operators, write snapshots
    streaming  -- Structured Streaming forms of grading and test counting
"""

__version__ = "0.1.0"
