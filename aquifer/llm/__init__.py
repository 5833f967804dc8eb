"""Text preprocessing for language models: extraction, filtering, deduplication, scoring and packing.

Nothing else in the library imports this package. Its operators follow three conventions:

- Null text is treated as an empty string, and text is never truncated.
- Operators named ``with_...`` preserve all rows and columns, but overwrite columns named like their outputs.
- All other operators read only the specified columns and drop rows with a null id.
"""
