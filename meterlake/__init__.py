"""meterlake: electricity meter analytics on Spark.

Raw readings are taken through a bronze (typed), silver (cleaned) and gold
(aggregated) layer and reported by region, time, weather and meter.  Every
operator is a plain ``DataFrame -> DataFrame`` function so that Catalyst sees
one declarative plan; I/O and catalog work sit at the edges.
"""

__version__ = "0.1.0"
