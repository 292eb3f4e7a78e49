"""Column-expression builders.  They return Columns, so everything stays inside
Spark's generated code; none of them is a Python UDF."""
