"""autostar: a vehicle-ownership star schema, its reports and delivery checks, on Spark."""

__version__ = "0.1.0"
