"""Column expressions shared by the jobs: text decoding, tokenizing, time windows."""

from logtally.functions.text import decode_utf8, is_well_formed_utf8, split_words, split_whitespace
from logtally.functions.windows import minute_start, window_start

__all__ = [
    "decode_utf8",
    "is_well_formed_utf8",
    "split_words",
    "split_whitespace",
    "minute_start",
    "window_start",
]
