"""The named jobs of the finance warehouse; each is a function of ``(spark, root)``.

``root`` is the folder holding the raw tables as ``<name>.parquet``.
"""
