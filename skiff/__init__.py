"""skiff: incremental file ingestion expressed as Spark DataFrame jobs.

A folder tree, the destination bucket's inventory, the ledger of earlier
uploads and the log of earlier runs are all tables.  Walking the tree,
selecting files by glob, deriving destination keys, detecting changes and
planning a sync are relational operations that Catalyst plans; only the byte
copy itself runs as Python inside executor tasks.

Sub-packages:

- ``sources``    reading and typing the input tables, and the object store sink
- ``functions``  column expressions (keys, globs, times, names)
- ``operators``  DataFrame -> DataFrame building blocks
- ``plans``      job configuration and the sync plan / run
- ``streaming``  Structured Streaming jobs
- ``queries``    ready-made reports taking ``(spark, tables_dir)``
"""

FOLDER_MIME = "application/vnd.google-apps.folder"

__all__ = ["FOLDER_MIME"]
