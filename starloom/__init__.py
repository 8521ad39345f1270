"""starloom: a Spark-native dimensional warehouse.

Turns normalized operational extracts (sales, HR, inventory, logistics and
finance) into star and snowflake schemas with reusable DataFrame operators,
then answers roll-up, drill-down and drill-across questions on top of them.

Layout:

* ``sources``   typed reads of the operational tables and sinks for the warehouse
* ``functions`` column expressions: calendar keys, exact money arithmetic
* ``operators`` set-based building blocks: latest-row, merges, SCD1/SCD2, lookups,
  data-quality counters, running balances
* ``plans``     the warehouse itself: dimensions, facts, loads, reports and checks
* ``streaming`` the streaming sales-fact load
* ``jobs``      one function ``(spark, source_root) -> DataFrame`` per published query
"""

__version__ = "0.1.0"
