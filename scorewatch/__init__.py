"""scorewatch: credit portfolio analytics and scorecard monitoring on Spark.

Every public function takes and returns Spark DataFrames (or small driver-side
values such as fitted scorecards and score breaks) and is built from Spark SQL
and MLlib operators, so the same code runs on a laptop and on a cluster.
"""

__version__ = "0.1.0"
