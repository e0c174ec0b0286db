"""civicdata: Spark pipelines for Brazilian public-sector data.

Sub-packages:

* ``functions`` - column builders for local text formats (dates, money, codes, names);
* ``operators`` - DataFrame-to-DataFrame building blocks (latest per key, semi-joins, unions, graph components);
* ``sources`` - readers and writers for delimited, positional, ragged, zipped and Parquet inputs;
* ``plans`` - the tax, slip, cinema, election and registry pipelines;
* ``streaming`` - incremental loads and continuously maintained summaries.
"""

__version__ = "0.1.0"
