"""Ready-made jobs over a folder of order tables.

Every function here takes a SparkSession and the folder that holds the
order tables as `<name>.parquet`, and returns a lazy DataFrame. Jobs that
write tables do so in a fresh folder under the session's checkpoint
directory and return what they read back.
"""
