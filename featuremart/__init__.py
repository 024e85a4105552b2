"""featuremart: monthly lending feature tables built as Spark jobs.

Raw monthly extracts of a consumer-lending book (loan instalments, customer
clickstream, attribute and financial captures, plus supplied labels) are
sliced into bronze snapshots, cleaned into silver tables, joined into a gold
feature store and profiled.  Every step is a DataFrame transformation built
from native Spark expressions, and a whole range of months runs as one job per
table.
"""

__version__ = "0.1.0"
