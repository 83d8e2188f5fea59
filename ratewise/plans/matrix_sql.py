"""Precomputed-matrix plans stated in SQL (DuckDB dialect), for tests."""

_FEATURES = """[CAST(x AS DOUBLE) FOR x IN string_split(trim(value, ''''), ',')[1:10]]"""

READ_FEATURE_MATRIX = f"""SELECT source, line_no, {_FEATURES} AS features
FROM matrix_lines WHERE source IN ('train_x', 'test_x')"""

READ_MATRIX_LABELS = """SELECT source, line_no, CAST(value AS DOUBLE) AS label
FROM matrix_lines WHERE source IN ('train_y', 'test_y')"""

ALIGN_MATRIX_ROWS = f"""WITH x AS (
  SELECT split_part(source, '_', 1) AS "set",
         row_number() OVER (PARTITION BY source ORDER BY line_no) - 1 AS position,
         {_FEATURES} AS features
  FROM matrix_lines WHERE source IN ('train_x', 'test_x')),
y AS (
  SELECT split_part(source, '_', 1) AS "set",
         row_number() OVER (PARTITION BY source ORDER BY line_no) - 1 AS position,
         CAST(value AS DOUBLE) AS label
  FROM matrix_lines WHERE source IN ('train_y', 'test_y'))
SELECT x."set", CAST(x.position AS BIGINT) AS position, x.features, y.label
FROM x JOIN y USING ("set", position)"""
