"""Predefined jobs that run on a folder of input tables. Each takes ``(spark, data_dir)``.

Jobs that write output also take a ``job_folder``. Passing the folder of a previous run resumes or
overwrites that run; omitting it creates a new folder under the cluster's shared folder. Companion
``*_sql`` modules compute the same results in DuckDB SQL where possible, and the tests compare the
two implementations.
"""
