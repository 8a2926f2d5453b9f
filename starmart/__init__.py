"""starmart: retail star-schema analytics on PySpark.

``starmart.jobs`` holds one ``(spark, root)`` function per query; the
packages below it hold the building blocks that take DataFrames.
"""
