"""Operators that turn a raw text corpus into training data for language models.

They take *documents*: a DataFrame with an integer ``doc_id``, a string ``text`` and any other columns. Unless an
operator documents otherwise:

- Null text is treated as empty. Texts are processed whole, so each text must fit in a task's memory.
- A *word* is a run of characters other than ASCII whitespace.
- Ids may be null or duplicated. Where order matters, ids sort ascending with nulls last, and ties are broken by a
  hash of the text, so results do not depend on partitioning.
- Each input row produces one output row, and empty input produces an empty result.
- A pass-through column with the same name as a result column is overwritten.
"""
