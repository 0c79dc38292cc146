"""strata: a layered customer/order analytics engine on Apache Spark.

Raw customer profiles and an order feed (bronze) are cleaned into a customer
dimension and an order fact (silver), rolled up per customer and month (gold)
and exposed as two semantic tables (diamond).  Serving queries, a declarative
metric layer, a guarded read-only SQL entry point, streaming refreshes and
jobs over the assistant's logs and uploaded files sit on top.

Every transform is a plain ``DataFrame -> DataFrame`` or ``Column -> Column``
function so that batch and streaming share one definition and Catalyst plans
the whole chain.
"""

__version__ = "0.1.0"
