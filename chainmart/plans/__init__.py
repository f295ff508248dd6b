"""Jobs over a folder of tables.

Every job takes ``(spark, base)`` where ``base`` holds ``<table>.parquet``
for the tables it reads, plus keyword parameters, and returns a DataFrame.
Jobs that write do so under a fresh folder of the shared checkpoint folder
unless ``out_dir`` is given, and return what they wrote, read back.
"""
