"""Every job and report as a function of `(spark, folder)`, where `folder` contains the input tables.

Inputs are never modified. Queries that persist tables write them to a new store under the cluster's
`spark.checkpoint.dir` and read the result back; to use your own store, call the job in
`quotematch.plans` directly. Each `<query>.sql` file in this package is a brute-force reference
implementation in DuckDB SQL, which the tests compare with the Spark result.
"""
