"""Token ids of whole texts, put together from the ids of their distinct chunks.

The word-level byte-pair vocabulary drops white space and never joins characters across it.
So a text's ids are those of its white-space separated chunks in order, and each distinct
chunk has to be encoded only once. Chunks are UTF-8 bytes split at ASCII white space, ids
are packed as little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator

Encode = Callable[[list[bytes]], Iterable[bytes]]


def missing_chunks(texts: list[bytes], known: dict[bytes, bytes]) -> list[bytes]:
    """The distinct chunks of ``texts`` that ``known`` lacks, in order of appearance."""
    found: dict[bytes, None] = {}
    for text in texts:
        found.update((c, None) for c in text.split() if c not in known)
    return list(found)


def packed_ids(texts: list[bytes], known: dict[bytes, bytes], encode: Encode) -> Iterator[bytes]:
    """The packed ids of every text; new chunks are encoded together and added to ``known``."""
    new = missing_chunks(texts, known)
    known.update(zip(new, encode(new), strict=True))
    for text in texts:
        yield b"".join(map(known.__getitem__, text.split()))


def slices(texts: Iterable[str | None], most_bytes: int = 4 << 20, most_rows: int = 10_000) -> Iterator[list[bytes]]:
    """Texts as UTF-8 in runs of about ``most_bytes``, so that only so many words exist at a time.

    NULL counts as empty text. A text longer than that is a run of its own.
    """
    run: list[bytes] = []
    size = 0
    for text in texts:
        data = (text or "").encode("utf-8", "replace")
        run.append(data)
        size += len(data)
        if size >= most_bytes or len(run) == most_rows:
            yield run
            run, size = [], 0
    if run:
        yield run


def read_vocabulary(path: str) -> dict:
    """The tokenizer file as a dictionary, without truncation and padding."""
    with open(path, encoding="utf-8") as f:
        return json.load(f) | {"truncation": None, "padding": None}
