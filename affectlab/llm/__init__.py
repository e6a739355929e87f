"""Operators for preparing language-model training text: scoring, deduplication, extraction,
filtering and tokenizing of whole document tables.

Each module holds one operator. Operators take DataFrames and column names, run inside Spark
tasks on Arrow batches, and never gather documents on the driver.
"""
