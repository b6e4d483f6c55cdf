"""Jobs over the utility tables.

Every job takes ``(spark, source_dir)``, reads the Parquet tables it needs
from ``source_dir`` and returns a lazy DataFrame (writing tables on the way
where the job is a load).  The DataFrame-level functions they call are
exported too, for use on tables from any source.
"""
