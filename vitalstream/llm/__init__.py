"""Operators that clean, filter and pack text for training language models.

Each module holds one operator with a general interface over DataFrames;
``queries`` applies them to the tables of a data folder.  Python tasks
unpickle this subpackage by value, so executors need no copy of it.
"""

import sys

from ..session import ship_by_value

ship_by_value(sys.modules[__name__])
