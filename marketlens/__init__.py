"""marketlens: Spark-native analytics for property listings and in-game purchase logs.

The package is organised the way a Spark job is assembled:

* ``sources``   - declared schemas, table readers and output writers;
* ``functions`` - Column helpers (rounding rules, ratios, calendar arithmetic);
* ``operators`` - reusable DataFrame -> DataFrame building blocks (exact and
  approximate percentiles, outlier trimming, modes, tiers, sessions);
* ``plans``     - the reports themselves, each a function of input DataFrames
  or of a folder holding the tables;
* ``streaming`` - Structured Streaming jobs over the purchase and listing feeds.

Every report returns a lazy DataFrame; nothing is collected unless an operator
needs a small, bounded value on the driver (the edges of tiers or
model coefficients).
"""

__version__ = "0.1.0"
