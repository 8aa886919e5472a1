"""Dataset jobs composed from the operators: one pure function per prepared table,
plus a runner of the form ``f(spark, raw_dir)`` that reads the raw layer."""
