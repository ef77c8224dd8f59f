"""Operators that turn a corpus of documents, vectors and conversations into training data for language models.

Nothing else in the library depends on this package. Documents are rows with ``doc_id`` and ``text`` columns.
Operators that add columns overwrite existing columns of the same name and leave the others unchanged.
"""

from tillroll.workspace import ship_module_with_tasks

ship_module_with_tasks(__name__)
