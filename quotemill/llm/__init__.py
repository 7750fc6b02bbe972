"""Text corpus preprocessing for language model training.

The operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column; some also read
``lang`` and ``source``. Extra columns may have any name. Reports ignore them, filters pass them through
unchanged, and operators that add columns overwrite any existing columns with the same name.
"""
