"""mercato: a Spark-native warehouse and analytics library for marketplace order data.

Raw extracts (orders, items, payments, reviews, customers, products, sellers and the
category translation) are staged, modelled as a star schema with one fact row per
order item, validated, and reported on. Every job is a DataFrame plan built from
Spark built-ins so that it scales out with the data.
"""

__version__ = "0.1.0"
