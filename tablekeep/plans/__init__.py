"""Job definitions. Each job takes a SparkSession and an input directory and returns a DataFrame.

Jobs that modify tables also take an `output_dir`. The input is never modified, and a later run with
the same output directory continues from the existing tables.
"""

from datetime import datetime

# Default "current time" for jobs, fixed so that runs are reproducible.
RUN_TIME = datetime(2021, 6, 1)
# Default "current time" for jobs that run after an initial load.
NEXT_RUN_TIME = datetime(2021, 6, 2)
