"""Training-data operators: quality, deduplication, language, URLs, HTML, mixing and tokens.

Each module holds one operator; ``queries`` applies them to a folder of tables.
Functions that run on executors travel with their code, so executors don't
need this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
