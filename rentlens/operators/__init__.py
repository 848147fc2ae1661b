"""DataFrame operators.  Each takes DataFrames and returns DataFrames; the
ones that learn statistics return small fitted objects that are applied as
literal expressions, like ``pyspark.ml`` models."""
