"""The jobs: one function per query, each taking (spark, data_dir); SQL statements of the
deterministic ones live beside them in the *_sql modules."""
