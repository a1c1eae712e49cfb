"""Words and word shingles of texts as 64-bit hashes, for use inside tasks.

Words are the runs of characters other than the six ASCII white-space characters, with A-Z in
lower case, as ``bytes.lower().split()`` gives them on UTF-8.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from xxhash import xxh3_64_intdigest

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
#: Whether a byte is white space, and masks of the first 0 to 8 bytes of a little-endian number.
BLANK = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
FIRST_BYTES = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)
#: Longest word that is hashed together with others, and bytes of text that are hashed at once.
LONG_WORD, BLOCK_BYTES = 64, 2_000_000


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finalizer of the splitmix64 generator)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hashed_words(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts in order, and the bounds of each text's words among them.

    Words are hashed together, eight bytes at a time; the few that are longer than ``LONG_WORD`` are hashed one by one.
    """
    data = b"".join((b" ", b" ".join([text or b"" for text in texts]).lower(), b" " * 9))
    blank = BLANK[np.frombuffer(data, np.uint8)]
    edges = np.flatnonzero(blank[1:] != blank[:-1]) + 1
    starts, sizes = edges[::2], edges[1::2] - edges[::2]
    eights = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))  # the eight bytes from each byte on
    hashes = mixed((eights[starts] & FIRST_BYTES[np.minimum(sizes, 8)]) + sizes.astype(np.uint64) * MULTIPLIER)
    at = np.arange(len(starts))
    for done in range(8, LONG_WORD, 8):
        at = at[sizes[at] > done]
        if not len(at):
            break
        hashes[at] = mixed(hashes[at] * MULTIPLIER + (eights[starts[at] + done] & FIRST_BYTES[np.minimum(sizes[at] - done, 8)]))
    for i in np.flatnonzero(sizes > LONG_WORD):
        hashes[i] = xxh3_64_intdigest(data[starts[i]:starts[i] + sizes[i]])
    ends = np.cumsum([len(text or b"") + 1 for text in texts], dtype=np.int64)
    return hashes, np.concatenate(([0], np.searchsorted(starts, ends)))


def _distinct(runs: np.ndarray) -> np.ndarray:
    runs = np.sort(runs)
    return runs[np.concatenate(([True], runs[1:] != runs[:-1]))]


def shingles(words: np.ndarray, width: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``width`` words; a shorter text is one run."""
    if len(words) == 0:
        return words
    n = max(1, len(words) - width + 1)
    runs = words[:n].copy()
    for k in range(1, min(width, len(words))):
        runs = runs * MULTIPLIER + words[k:n + k]
    return _distinct(mixed(runs + np.uint64(min(width, len(words)))))


def shingle_sets(texts: list[bytes | None], width: int) -> Iterator[np.ndarray]:
    """The ``shingles`` of every text, computed for many texts at once."""
    ends = np.cumsum([len(text or b"") for text in texts], dtype=np.int64)
    start = 0
    while start < len(texts):
        held = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, held + BLOCK_BYTES, side="right")))
        words, bounds = hashed_words(texts[start:end])
        n = max(0, len(words) - width + 1)
        runs = words[:n]
        for k in range(1, width):
            runs = runs * MULTIPLIER + words[k:n + k]
        runs = mixed(runs + np.uint64(width))
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            yield _distinct(runs[a:b - width + 1]) if b - a >= width else shingles(words[a:b], width)
        start = end
