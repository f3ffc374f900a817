"""Text corpus preparation for LLM training: filtering, deduplication, mixing and sharding.

Every operator takes a DataFrame with an integer `doc_id` and a `text` column. Unless documented otherwise:

- null text is treated as empty, and text is never truncated;
- a null `doc_id` sorts last;
- rows with the same `doc_id` and text count as one document, and each receives that document's result;
- other columns pass through regardless of name, but an output column overwrites one with the same name;
- empty input produces empty output.

Nothing else in the library depends on this package.
"""
