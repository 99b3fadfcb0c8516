"""Prepare a text corpus for language-model training: extract, filter, deduplicate, tokenize and pack.

Every operator takes a DataFrame and reads only the columns listed in its docstring, so extra
columns are safe regardless of their names. Null text is treated as an empty string, long text is
never truncated, and empty input produces an empty result with the usual schema.
Nothing else in `macropanel` depends on this package.
"""
