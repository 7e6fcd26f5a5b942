"""shoplens: retail sales and shop-order analytics as Spark DataFrame jobs.

The package turns raw retail exports into typed tables, checks keys and
integrity rules, applies batches of pending orders all-or-nothing per order,
and answers business questions (filters, joins, aggregates, subqueries and
rankings) as declarative DataFrame plans that Catalyst can optimize.

Subpackages:

* ``functions``  - column expressions (date parsing, price tiers).
* ``sources``    - table loading, CSV landing files, file copy and audit.
* ``operators``  - DataFrame-to-DataFrame building blocks.
* ``plans``      - ready-made jobs taking ``(spark, data_dir)``.
* ``streaming``  - Structured Streaming versions of the landing ingest,
  the monthly sales totals and the order-batch apply.
"""

__version__ = "0.1.0"
