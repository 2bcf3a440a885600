"""Road-demand forecasting on Spark, per map cell and quarter hour."""

__version__ = "0.1.0"
