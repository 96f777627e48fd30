"""Order-to-cash analytics on Spark: the fiscal-year ledger of orders and the yearly order report."""

# Part of the default output folder of stored jobs, so that results written by
# one version are never resumed or returned by another.
__version__ = "0.1.0"
