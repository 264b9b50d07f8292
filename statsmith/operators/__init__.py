"""DataFrame operators: ``DataFrame -> DataFrame`` functions over any table.

They take column names and parameters; none of them collects fact rows to the
driver.  Use them directly or through ``df.transform``.
"""
