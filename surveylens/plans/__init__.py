"""Named analyses and jobs composed from the operators.

Every query is a function ``(spark, folder)`` returning a DataFrame, where
``folder`` holds the survey tables. ``populations`` defines the raw, valid,
clean and cohort populations the analyses start from.
"""
