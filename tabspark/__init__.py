"""tabspark: restaurant point-of-sale analytics on Apache Spark.

Tabs (orders), their lines, tenders, the audit log and the customer credit
ledger are DataFrames; reports, floor views, ledger views, order commands,
data-quality checks and streams are functions over them.
"""

__version__ = "0.1.0"
