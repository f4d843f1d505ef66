"""ledgerline: a Spark-native batch lakehouse for sales orders.

Raw order-line files land in a Bronze folder, are typed, cleaned and
deduplicated into a keyed Silver table, and are shaped into a star schema
(date, customer and product dimensions plus a sales fact) in Gold.  On top
of the star sit data-quality checks and business questions about revenue,
customers, products and periods.

Every step is a ``DataFrame -> DataFrame`` function so that Catalyst plans
the whole chain; only archive extraction and file landing run Python on the
executors.
"""

__version__ = "0.1.0"
