"""Transform stored web page snapshots into tables of labelled links using Spark."""

__version__ = "0.1.0"
