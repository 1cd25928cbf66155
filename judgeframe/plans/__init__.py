"""Jobs over a folder of judge tables.

Each public function takes ``(spark, root)``: a session and a folder holding
the tables as ``<name>.parquet``. Read-only queries return a DataFrame; jobs
that change tables write new snapshots under a folder of their own and return
the main snapshot read back.
"""
