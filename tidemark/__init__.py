"""tidemark: keyed analytics on ordered event feeds, as plain Spark DataFrame functions.

Every operator takes and returns a DataFrame. Arrival order is an explicit
``seq`` column, event time and arrival time are ordinary columns, and all
work is expressed with Spark's DataFrame API so that Catalyst plans it and
the cluster runs it in parallel.
"""

__all__ = ["sources", "sinks", "functions", "operators", "plans", "streaming"]
