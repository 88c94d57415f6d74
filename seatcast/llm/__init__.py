"""Text corpus preparation for language-model training: cleaning, scoring, mixing and packing.

A *documents* table has an integer ``doc_id`` and a string ``text``. Every operator processes the
full text, treats null text as an empty string, and returns an empty result for empty input.
Operators read only the columns they reference, regardless of what other columns are named. When an
operator passes input columns through, an added column overwrites any input column of the same name.
"""
