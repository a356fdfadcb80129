"""Built-in analyses, each a function that takes a SparkSession and a study folder.

Where an analysis can be expressed in plain SQL, the reference query is defined next to the function
as `<NAME>_SQL`. It runs on DuckDB over views of the study's tables, and the tests check the
function's output against it.
"""
