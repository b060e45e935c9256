"""Every job and report, exposed as a function of ``(spark, data_dir)`` that returns a DataFrame.

``data_dir`` holds the raw tables as ``NAME.parquet``. Queries that run a job publish to a scratch
namespace and return the result read back from it; call the job in ``stopgauge.plans`` to publish
to a persistent location.

The ``.sql`` file next to each query is a DuckDB reference implementation, written for clarity rather
than scale. The tests compare the two results.
"""
