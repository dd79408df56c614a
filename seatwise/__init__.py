"""seatwise: Spark-native cleaning, star-schema modelling and operational
analytics for course-enrolment attempts.

Raw landing-zone tables (Bronze) are typed, trimmed and deduplicated into
Silver, modelled as a star schema in Gold, and reported on with plain
DataFrame plans that Catalyst optimises.  Every job is a function from
DataFrames to DataFrames, so it runs unchanged from a laptop to a cluster.
"""

__version__ = "0.1.0"
