"""Operators that prepare text for training language models. See `README.md` in this folder.

Each takes DataFrames with a `doc_id` and a `text` column. Nothing else in the library imports this package.
"""

from queueframe.tasks import register_pickle_by_value

register_pickle_by_value(__name__)
