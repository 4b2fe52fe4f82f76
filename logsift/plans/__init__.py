"""End-to-end jobs: each reads the stored tables from a folder and runs operators.

Every job function takes ``(spark, data_dir)`` plus keyword parameters, so a
scheduler can call it directly. Jobs that write folders take an ``out_dir``;
without one they write under the session's checkpoint folder.
"""
