"""Jobs: staging, the star schema, reports, ingest and publishing.

Each module holds DataFrame-to-DataFrame functions and, named after the result
they produce, job functions of ``(spark, folder)`` that read the input tables
stored in ``folder``.
"""
