"""Column expressions shared by the operators: tokens, integers, entropy."""

from .entropy import rounded_ratio, surprise
from .numeric import as_index, as_int64, is_digits, is_int64
from .text import (clean_tokens, comma_fields, field, is_blank, is_word, strip_parentheses,
                   strip_token_parentheses, tokens)

__all__ = [
    "as_index", "as_int64", "clean_tokens", "comma_fields", "field", "is_blank",
    "is_digits", "is_int64", "is_word", "rounded_ratio", "strip_parentheses", "surprise",
    "strip_token_parentheses", "tokens",
]
