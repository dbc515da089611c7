"""bazaar: a Spark warehouse for marketplace orders, payments and items.

Raw order, payment and item rows are cleaned into detail tables and rolled up
into payment, monthly and delivery summaries, with audits, customer and seller
analytics, CSV landing loads and streaming variants on top. Every job is a
DataFrame transformation that Spark plans and runs across the cluster.
"""

__version__ = "0.1.0"
