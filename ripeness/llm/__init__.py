"""Operators that turn raw text into training data for language models.

The rest of the library does not depend on this package. Operators read columns by name (`doc_id`, `text`,
`source` and so on). Those that return input rows preserve all other columns, but an added column overwrites an
input column of the same name. Null text is treated as empty, and an empty input produces an empty result.
Each text is processed in full, so task memory scales only with the length of the longest text.
"""
