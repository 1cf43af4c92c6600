"""starforge: a Spark-native builder of a dimensional sales warehouse.

Landing invoice lines (CSV exports, Excel workbooks or a landing table) are staged,
enriched and modelled into a star schema of four dimensions and one fact, published as
tables, checked and reported on, all as DataFrame plans that Spark distributes.
"""

__version__ = "0.1.0"
