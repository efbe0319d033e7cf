"""starmart: property-sale extracts to a star-schema warehouse on Spark.

Raw extract lines are typed against a twelve-column contract, cleaned (price and area rules,
one row per disposition), modelled as a calendar, location and property-type dimension around a
sales fact, stored as partitioned Parquet and queried with Spark SQL or ready-made market
questions.
"""

__version__ = "0.1.0"
