"""Predefined jobs with the signature `query(spark, data_dir) -> DataFrame`.

`data_dir` contains the inputs listed in `tripmart.sources.schemas.INPUT_COLUMNS` as
`<name>.parquet`. Jobs that write tables use their own temporary warehouse. Most jobs have a
matching `<NAME>_SQL` constant: an independent DuckDB reference query that the tests compare against.
"""
