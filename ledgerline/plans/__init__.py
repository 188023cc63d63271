"""Jobs composed from the operators, each a function of `(spark, data_dir)`.

Beside each job module, the `*_sql` module states in DuckDB SQL what its jobs
return; the tests compare the two.
"""
