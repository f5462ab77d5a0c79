"""Plain statistics of whole texts, computed for a slice of texts at a time."""

from __future__ import annotations

import numpy as np

from farebox.llm.words import (
    NOT_SPACE, Texts, Words, find_words, hash_spans, hash_windows, hash_words, mix, windows,
)

_BYTES = np.arange(256)
SYMBOLS = np.isin(_BYTES, list(b"#*$%&|<>"))
_NEWLINE = _BYTES == 0x0A
_FIRST_BYTES = (_BYTES & 0xC0) != 0x80
_UPPER = (_BYTES >= 0x41) & (_BYTES <= 0x5A)
_LETTERS = _UPPER | ((_BYTES >= 0x61) & (_BYTES <= 0x7A))
_DIGITS = (_BYTES >= 0x30) & (_BYTES <= 0x39)
_ENDS = np.isin(_BYTES, list(b".!?"))
_MARKS = (_BYTES > 0x20) & (_BYTES < 0x7F) & ~_LETTERS & ~_DIGITS


def repeated_lines(texts: Texts, words: Words) -> np.ndarray:
    """Per text, the lines with a word that equal an earlier line of the text."""
    lines = find_words(texts, ~_NEWLINE)
    first = np.searchsorted(words.starts, lines.starts)
    worded = np.searchsorted(words.starts, lines.starts + lines.lengths) > first
    rows = lines.rows[worded]
    keys = hash_spans(texts.data, lines.starts[worded], lines.lengths[worded]) ^ mix(rows.astype(np.uint64))
    _, new = np.unique(keys, return_index=True)
    return np.bincount(rows, minlength=len(texts)) - np.bincount(rows[new], minlength=len(texts))


def repeated_words(texts: Texts, words: Words, hashes: np.ndarray, size: int = 3) -> np.ndarray:
    """Per text, the words inside windows of ``size`` words that occur twice or more in it."""
    at, rows = windows(words, size), words.rows
    keys = hash_windows(hashes, at, size) ^ mix(rows[at].astype(np.uint64))
    order = np.argsort(keys)
    ordered = keys[order]
    same = np.zeros(len(keys) + 1, bool)
    same[1:-1] = ordered[1:] == ordered[:-1]
    again = at[order[same[1:] | same[:-1]]]
    covered = np.zeros(len(words), bool)
    for k in range(size):
        covered[again + k] = True
    return np.bincount(rows[covered], minlength=len(texts))


def basic_statistics(texts: Texts) -> dict[str, np.ndarray]:
    """Word, symbol and repetition counts per text; words end at ASCII white space."""
    words = find_words(texts, NOT_SPACE)
    hashes = hash_words(texts, words)
    return {
        "n_words": words.counts,
        "word_chars": texts.count(NOT_SPACE & _FIRST_BYTES),
        "n_symbols": texts.count(SYMBOLS),
        "n_dup_lines": repeated_lines(texts, words),
        "n_repeat_words": repeated_words(texts, words, hashes),
    }


#: Inputs of the quality classifier, in the order of the feature vector.
FEATURES = (
    "log_words", "word_length", "symbol_share", "mark_share", "digit_share", "upper_share",
    "non_ascii_share", "sentence_share", "line_words", "dup_line_share", "repeat_share",
    "echo_share", "distinct_share",
)


def feature_matrix(texts: Texts) -> np.ndarray:
    """One row of FEATURES per text; a text without words has zeros throughout."""
    words = find_words(texts, NOT_SPACE)
    hashes = hash_words(texts, words)
    n, rows = np.maximum(words.counts, 1), words.rows
    chars = np.maximum(texts.count(NOT_SPACE & _FIRST_BYTES), 1)
    letters = np.maximum(texts.count(_LETTERS), 1)
    lines = texts.count(_NEWLINE) + 1
    echo = np.zeros(len(words), bool)
    echo[1:] = (hashes[1:] == hashes[:-1]) & (rows[1:] == rows[:-1])
    _, new = np.unique(hashes ^ mix(rows.astype(np.uint64)), return_index=True)
    matrix = np.stack([
        np.log1p(words.counts), chars / n, texts.count(SYMBOLS) / chars, texts.count(_MARKS) / chars,
        texts.count(_DIGITS) / chars, texts.count(_UPPER) / letters,
        texts.count(_BYTES >= 0xC0) / chars, texts.count(_ENDS) / n, n / lines,
        repeated_lines(texts, words) / lines, repeated_words(texts, words, hashes) / n,
        np.bincount(rows[echo], minlength=len(texts)) / n,
        np.bincount(rows[new], minlength=len(texts)) / n,
    ], axis=1)
    matrix[words.counts == 0] = 0
    return matrix
