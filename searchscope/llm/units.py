"""Texts cut into units that tokenizers encode independently."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def cut_units(texts: list[bytes]) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All texts cut before every space that follows a visible character, as a dictionary of the
    distinct units, and the text that each unit belongs to.

    No token of the usual vocabularies reaches over such a place, so equal units have equal
    tokens.  Visible are printing ASCII characters and the letters from U+00C0 to U+00FF."""
    whole = np.frombuffer(b"".join(texts), "u1")
    sizes = np.fromiter(map(len, texts), "i8", len(texts))
    first = np.concatenate([[0], np.cumsum(sizes)])
    visible = (whole > 32) & (whole < 127)
    visible[1:] |= whole[:-1] == 0xC3
    cut = whole == 32
    cut[1:] &= visible[:-1]
    cut[first[:-1][sizes > 0]] = True
    starts = np.flatnonzero(cut)
    units = pa.LargeStringArray.from_buffers(
        len(starts), pa.py_buffer(np.append(starts, len(whole))), pa.py_buffer(whole))
    return units.dictionary_encode(), np.searchsorted(first, starts, "right") - 1


def as_objects(values: pa.Array) -> list:
    """The values as Python objects; several times faster than ``to_pylist`` for texts."""
    return values.to_numpy(zero_copy_only=False).tolist()
