"""Runnable jobs over a folder of tables: each takes (spark, data_dir) and returns a DataFrame.

``data_dir`` holds one Parquet table per name (``revenue_store.parquet`` and so on).
Jobs that produce tables write them under the session's checkpoint folder and
return what they wrote, read back.
"""
