"""Profile, clean and classify groundwater observations with Apache Spark."""

__version__ = "0.2.0"
