"""DataFrame-to-DataFrame building blocks.

Every function takes DataFrames and column names and returns a lazy
DataFrame; none creates a session or collects table rows to the driver.
"""
