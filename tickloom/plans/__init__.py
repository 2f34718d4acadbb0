"""Predefined queries over a directory of raw tables. Each takes ``(spark, data_dir)``.

The queries call the operators and jobs with standard parameters. Those that write output use a new
directory under ``spark.checkpoint.dir``; call the job directly to choose the path. Each ``*_sql``
module holds the DuckDB reference SQL that the tests compare the corresponding queries against.
"""

from datetime import date

# Models and scalers are fitted on data available before this date and evaluated on the rest.
TRAIN_TEST_CUTOFF = date(2024, 1, 1)
