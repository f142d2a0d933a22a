"""Column expressions that use Spark's built-in functions. Only mounted keys require a Python UDF."""
