"""Jobs over the landed tables: each takes ``(spark, folder)`` and returns a DataFrame.

``folder`` holds one Parquet file per table (``residents.parquet``,
``cube_documents.parquet`` and so on).  Jobs that must persist a result write
it below the shared folder named by ``spark.checkpoint.dir`` and return the
rows read back.  Where plain SQL can state the result, the SQL sits beside
the job as a constant named for what it computes.
"""
