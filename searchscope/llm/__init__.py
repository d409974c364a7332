"""Operators that prepare training data for language models.

Each module holds one operator on DataFrames; ``queries`` applies them to the tables of a
folder with production parameters.
"""

import sys

from searchscope.session import ship_with_tasks

ship_with_tasks(sys.modules[__name__])
