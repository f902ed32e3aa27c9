"""daytally: Spark jobs for personal activity data and daily digests.

The library turns health-tracker exports from many people into daily metric
tables, profiles those exports, builds one Markdown digest per person and day
from landed feed responses, and cuts digests into message-sized chunks.

Every operator takes and returns DataFrames and is written with Spark's
built-in column expressions so that Catalyst can prune, push down and
partially aggregate the work.  Job entry points taking ``(spark, tables_dir)``
live in :mod:`daytally.plans`.
"""

__version__ = "0.1.0"
