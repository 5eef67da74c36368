"""shopledger: a retail analytics warehouse built on Apache Spark.

Landed customer CSV lines, product JSON files and order Parquet rows are
loaded with lineage (``sources``), cleaned and merged into current-state
tables (``operators``, ``plans.warehouse``), published as a star schema
(``plans.model``) and analysed by sales, customer and product marts
(``plans.sales``, ``plans.customers``, ``plans.products``).  Incremental
and streaming variants live in ``plans.refresh`` and ``streaming``.
"""

__version__ = "0.1.0"
