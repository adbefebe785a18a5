"""Normalize, tokenize and shingle UTF-8 texts. Tokens and shingles are 64-bit hashes."""

from __future__ import annotations

import sys
from functools import cache

import numpy as np
import regex

from shopledger.llm.arrays import (
    RaggedArray,
    RollingHash,
    hash_powers,
    mix64,
    concat_ranges,
)

SPACE = ord(" ")
# Number of characters hashed per chunk. Bounds memory usage on very large texts.
CHUNK_CHARS = 1 << 19

# Translation table that lowercases A-Z and maps ASCII whitespace to spaces.
_ASCII_FOLDING = bytes.maketrans(b"\t\n\v\f\r", b"     ").lower()


def hash_whitespace_tokens(texts: list[bytes]) -> RaggedArray:
    """Lowercase A-Z, split on ASCII whitespace and hash each token."""
    padded = [b" %b " % text.translate(_ASCII_FOLDING) for text in texts]
    return _hash_words(RaggedArray.of_bytes(padded))


def hash_alphanumeric_tokens(texts: list[bytes]) -> RaggedArray:
    """Lowercase and hash each run of Unicode letters and digits."""
    return _hash_words(_fold_unicode(texts))


def normalize_code_points(texts: list[bytes]) -> RaggedArray:
    """Return the code points of each text's lowercased alphanumeric tokens.

    Tokens are separated by single spaces, with one leading and one trailing space.
    """
    code_points = _fold_unicode(texts)
    keep_mask = code_points.values != SPACE
    keep_mask[1:] |= code_points.values[:-1] != SPACE
    keep_mask[code_points.offsets[:-1]] = True
    return code_points.where(keep_mask)


def normalize_texts(texts: list[bytes]) -> list[bytes]:
    """Return the output of ``normalize_code_points`` encoded as UTF-8."""
    return [
        text.tobytes().decode("utf-32-le").encode()
        for text in normalize_code_points(texts)
    ]


def shingle_sets(texts: list[bytes], width: int) -> RaggedArray:
    """Return each text's sorted, distinct shingle hashes.

    A shingle spans ``width`` whitespace-delimited tokens. Shorter non-empty texts yield one shingle.
    """
    tokens = hash_whitespace_tokens(texts)
    token_counts = tokens.lengths()
    widths = np.clip(token_counts, 1, width)
    shingle_counts = token_counts - widths + 1
    starts = concat_ranges(tokens.offsets[:-1], shingle_counts)
    shingles = RollingHash(tokens.values).at(starts, np.repeat(widths, shingle_counts))
    return RaggedArray.of_lengths(shingles, shingle_counts).as_sets()


def _fold_unicode(texts: list[bytes]) -> RaggedArray:
    padded = [f" {text.decode(errors='replace')} " for text in texts]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    return RaggedArray.of_lengths(
        _unicode_folding_table().take(code_points), list(map(len, padded))
    )


@cache
def _unicode_folding_table() -> np.ndarray:
    """Build a lookup table mapping word characters to lowercase and all others to a space."""
    table = np.arange(sys.maxunicode + 1, dtype="<u4")
    all_chars = table.tobytes().decode("utf-32-le", "surrogatepass")
    for non_word_match in regex.finditer(r"[^\p{L}\p{M}\p{N}]+", all_chars):
        table[non_word_match.start() : non_word_match.end()] = SPACE
    for upper_char in regex.findall(r"[\p{Lu}\p{Lt}]", all_chars):
        table[ord(upper_char)] = ord(upper_char.lower()[0])
    return table


@cache
def _chunk_hash_powers() -> tuple[np.ndarray, np.ndarray]:
    return hash_powers(CHUNK_CHARS)


def _hash_words(characters: RaggedArray) -> RaggedArray:
    """Compute a polynomial hash of each word. Every text must begin and end with a space."""
    in_word = characters.values != SPACE
    starts = np.flatnonzero(in_word[1:] > in_word[:-1]) + 1
    sums, inverses = np.zeros((2, len(starts) + 1), np.uint64)
    powers, inverse_powers = _chunk_hash_powers()
    chunk_factor = powers[-1]
    inverse_chunk_factor = inverse_powers[-1]
    for chunk_start in range(0, len(in_word), CHUNK_CHARS):
        if chunk_start:
            powers = powers * chunk_factor
            inverse_powers = inverse_powers * inverse_chunk_factor
        # XOR maps spaces to zero, so each sum can safely extend to the start of the next word.
        terms = characters.values[chunk_start : chunk_start + CHUNK_CHARS] ^ SPACE
        terms = terms * powers[: len(terms)]
        first, last = np.searchsorted(starts, [chunk_start, chunk_start + CHUNK_CHARS])
        local_starts = starts[first:last] - chunk_start
        sums[first : first + 1] += terms[
            : local_starts[0] if len(local_starts) else None
        ].sum()
        sums[first + 1 : last + 1] = np.add.reduceat(terms, local_starts)
        inverses[first + 1 : last + 1] = inverse_powers[local_starts]
    return RaggedArray(
        mix64((sums * inverses)[1:]), np.searchsorted(starts, characters.offsets)
    )
