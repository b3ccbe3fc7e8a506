"""fundlens: Spark jobs that monitor option-income funds.

The package reads landed holdings files, intraday trade files and market-data
responses, classifies and nets positions per file, prices options against
landed chains, looks positions back through the archive and sums Greek
exposure per fund and underlying.  Every operator is a function from
DataFrames to a DataFrame, so a whole archive of funds and days runs as one
lazy plan.
"""

__version__ = "0.1.0"
