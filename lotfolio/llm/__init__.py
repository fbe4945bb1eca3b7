"""Operators that prepare a text corpus for training language models.

Nothing else in the library imports this package. Its operators share these conventions:

* Documents have an integer ``doc_id`` and a ``text`` column; null text is treated as empty.
* A word is a maximal run of characters other than space and U+0009 to U+000D.
* Every input row gets a result, including duplicate rows, and empty input produces empty output.
* When an operator passes input columns through, an added column replaces any input column of the same name.
"""
