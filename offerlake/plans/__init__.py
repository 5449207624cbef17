"""End-to-end jobs.  Each takes a session and the folder holding the service's
tables (``offer_store.parquet``, ``dump_files.parquet``, ...) and returns a
DataFrame; loaders also write their outputs under the shared work folder."""
