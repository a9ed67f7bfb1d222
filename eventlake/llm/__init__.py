"""Text-corpus operators for preparing language-model training data.

Each module holds one operator on a table of documents (``doc_id``, ``text`` and any
further columns) and a ``*_query(spark, tables_dir)`` function that applies it to the
whole standard table. Python inside tasks works on Arrow batches with numpy; Spark does
the partitioning, the shuffles and the recovery.
"""

from eventlake.python_tasks import pickle_package_by_value

pickle_package_by_value()
