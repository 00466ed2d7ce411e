"""Lake, marts, dashboards and alerts for a fleet of temperature and humidity loggers, on Spark."""

__version__ = "0.1.0"
