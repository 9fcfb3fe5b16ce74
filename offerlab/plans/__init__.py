"""Jobs: each reads the tables of a folder and returns (or writes) one result.

Every job has the signature ``job(spark, tables_dir)`` and builds its plan from
the operators; parameters have keyword defaults.
"""
