"""Operators for preparing text corpora as training data.

Each module holds one operator with a general DataFrame interface; the
``queries`` module applies them to the ``documents`` table.  Python task
functions are shipped by value, so workers need not have the package.
"""

from marketbars.session import ship_by_value

ship_by_value(__name__)
