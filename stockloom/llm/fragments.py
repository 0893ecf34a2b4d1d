"""Cached tokenization that encodes each distinct text fragment once per worker instead of once per occurrence."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stockloom.llm import arrays

_MEMO_BYTES = 64 * 2**20
_TOKEN_IDS_TYPE = pa.list_(pa.int32())


def get_tokenizer_path(name: str) -> str:
    """Return the path of a vocabulary file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


class FragmentCache:
    """Encodes texts by splitting them at boundaries no token can span and caching each fragment's token ids.

    ``cuts[a, b]`` indicates whether a text may be split between bytes a and b. ``canonicalize`` maps fragments
    with the same encoding to one canonical form. The cache is cleared when full, which costs time but does not
    affect results.
    """

    def __init__(
        self,
        cuts: np.ndarray,
        encode_batch: Callable[[list[str]], Iterable[list[int]]],
        canonicalize: Callable[
            [pa.StringArray], pa.StringArray
        ] = lambda fragments: fragments,
    ) -> None:
        self._cuts = cuts.ravel()
        self._encode_each = encode_batch
        self._canonical = canonicalize
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's token ids as a ragged array of values and offsets. A null text has no tokens."""
        data, offsets = arrays.from_binary(texts)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._cuts[(data[:-1].astype(np.uint16) << 8) | data[1:]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        fragments = arrays.to_binary(data, boundaries).dictionary_encode()
        canonical_forms = self._canonical(
            fragments.dictionary.view(pa.string())
        ).dictionary_encode()
        token_ids = (
            self._ids_of(canonical_forms.dictionary)
            .take(canonical_forms.indices)
            .take(fragments.indices)
        )
        return token_ids.values.to_numpy(), token_ids.offsets.to_numpy()[
            np.searchsorted(boundaries, offsets)
        ].astype(np.int64)

    def _ids_of(self, unique_fragments: pa.StringArray) -> pa.ListArray:
        if self._fragments.nbytes + self._ids.nbytes > _MEMO_BYTES:
            self._forget()
        # Use the cache as the probe side so that the hash table is only as large as the batch.
        batch_indices = pc.index_in(self._fragments, unique_fragments)
        cache_indices = np.full(len(unique_fragments), -1)
        cache_indices[batch_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            batch_indices.is_valid()
        ).to_numpy()
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._fragments) + np.arange(
            len(cache_misses)
        )

        new_fragments = unique_fragments.take(cache_misses)
        new_ids = pa.array(
            self._encode_each(new_fragments.to_numpy(zero_copy_only=False).tolist()),
            _TOKEN_IDS_TYPE,
        )
        self._fragments, self._ids = pa.concat_arrays(
            [self._fragments, new_fragments]
        ), pa.concat_arrays([self._ids, new_ids])
        return self._ids.take(cache_indices)

    def _forget(self) -> None:
        self._fragments, self._ids = pa.array([], pa.string()), pa.array(
            [], _TOKEN_IDS_TYPE
        )
