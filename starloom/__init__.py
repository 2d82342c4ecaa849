"""Starloom: a retail star-schema warehouse on PySpark.

Changes from a web shop, an inventory system and store point-of-sale (POS) systems are staged in
batches, loaded into four dimensions and one sales fact table, validated, and analysed.
"""

__version__ = "0.1.0"
