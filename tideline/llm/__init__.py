"""Operators that prepare documents, pages and vectors for language-model training.

Every operator takes and returns DataFrames. Those that need more than Spark's
own functions work on Arrow batches inside the tasks; nothing that grows with
the corpus passes through the driver.
"""
