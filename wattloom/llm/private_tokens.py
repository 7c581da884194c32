"""Private token counts: the top level of the token-group matrix, where all other sets form a single group.

A set's overlap with that group is its size minus its private tokens, i.e. those that occur in no other set. For most
documents this upper bound already rules out any match, so their tokens never need to be stored or grouped.

Tokens are shuffled in packed form, as a bucket ID plus 32 hash bits. Colliding tokens are not counted as private, which
can only loosen the bound. Each set claims (tags with its fingerprint) only enough tokens to be pruned; the rest are
shuffled without an owner. The resulting counts are packed in the same way, bucketed by owner.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wattloom.llm.shingles import build_shingle_sets
from wattloom.llm.texts import (
    pack_binary_cells,
    distinct,
    map_text_batches,
    run_start_mask,
)
from wattloom.settings import get_shuffle_partitions

_TOKENS_PER_BUCKET = 1_000_000

# Each set claims this multiple of the number of private tokens needed to prune it.
_CLAIM_FACTOR = 2


def count_private_tokens(
    texts: DataFrame, width: int, threshold: Fraction, total_tokens: int
) -> DataFrame:
    """Return a lower bound on the ``private`` token count per set ``fingerprint``, omitting sets with none.

    Tokens are deduplicated within each batch before the shuffle, so frequent tokens do not skew the buckets.
    """
    num_buckets = max(
        get_shuffle_partitions(texts.sparkSession),
        -(-total_tokens // _TOKENS_PER_BUCKET),
    )

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            yield _build_postings(
                build_shingle_sets(batch["text"].to_pylist(), width),
                float(1 - threshold),
                num_buckets,
            )

    def count_by_owner(postings: pa.Table) -> pa.Table:
        owners, counts = np.unique(
            _find_private_token_owners(postings), return_counts=True
        )
        bucket_ids, starts = np.unique(
            (owners >> 32) * num_buckets >> 32, return_index=True
        )
        cells = (
            pack_binary_cells(values, [*starts, len(owners)])
            for values in (owners, counts.astype(np.uint32))
        )
        return pa.table(
            [bucket_ids.view(np.int64), *cells], ["bucket", "owners", "counts"]
        )

    postings = map_text_batches(
        texts.select("text"),
        emit_postings,
        "bucket bigint, claimed binary, owners binary, others binary",
    )
    partial_counts = postings.groupBy("bucket").applyInArrow(
        count_by_owner, "bucket bigint, owners binary, counts binary"
    )
    return partial_counts.groupBy("bucket").applyInArrow(
        _sum_counts_by_owner, "fingerprint bigint, private bigint"
    )


def _build_postings(
    sets: list[np.ndarray], max_distance: float, num_buckets: int
) -> dict:
    def encode_tokens(token_arrays: list[np.ndarray]) -> np.ndarray:
        tokens = np.concatenate(token_arrays)
        return ((tokens & 0xFFFFFFFF) * num_buckets >> 32 << 32) | (tokens >> 32)

    claim_counts = [
        min(len(tokens), _CLAIM_FACTOR * (int(len(tokens) * max_distance) + 4))
        for tokens in sets
    ]
    claimed, owners, shared = _resolve_token_ownership(
        encode_tokens([tokens[:count] for tokens, count in zip(sets, claim_counts)]),
        np.repeat(np.array([tokens.sum() for tokens in sets]), claim_counts),
    )
    unowned = distinct(
        np.append(
            shared,
            encode_tokens(
                [tokens[count:] for tokens, count in zip(sets, claim_counts)]
            ),
        )
    )
    bucket_ids = distinct(np.append(claimed, unowned) >> 32)
    claimed_offsets, unowned_offsets = (
        np.append(keys.searchsorted(bucket_ids << 32), len(keys))
        for keys in (claimed, unowned)
    )
    return {
        "bucket": bucket_ids.view(np.int64),
        "claimed": pack_binary_cells(claimed.astype(np.uint32), claimed_offsets),
        "owners": pack_binary_cells(owners, claimed_offsets),
        "others": pack_binary_cells(unowned.astype(np.uint32), unowned_offsets),
    }


def _find_private_token_owners(postings: pa.Table) -> np.ndarray:
    """Return the owner of each private token in a bucket."""
    claimed, owners, _ = _resolve_token_ownership(
        _unpack_binary_cells(postings["claimed"], np.uint32),
        _unpack_binary_cells(postings["owners"], np.uint64),
    )
    unowned = np.sort(_unpack_binary_cells(postings["others"], np.uint32))
    return (
        owners[unowned.take(unowned.searchsorted(claimed), mode="clip") != claimed]
        if len(unowned)
        else owners
    )


def _sum_counts_by_owner(tallies: pa.Table) -> pa.Table:
    owners, owner_idx = np.unique(
        _unpack_binary_cells(tallies["owners"], np.int64), return_inverse=True
    )
    totals = np.bincount(owner_idx, _unpack_binary_cells(tallies["counts"], np.uint32))
    return pa.table({"fingerprint": owners, "private": totals.astype(np.int64)})


def _unpack_binary_cells(cells: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(cells.to_pylist()), dtype)


def _resolve_token_ownership(
    tokens: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted tokens with exactly one owner, their owners, and the tokens with multiple owners."""
    order = np.argsort(tokens)
    tokens, owners = tokens[order], owners[order]
    is_first = run_start_mask(tokens)
    is_shared = np.zeros(np.count_nonzero(is_first), bool)
    is_shared[np.cumsum(is_first)[run_start_mask(owners) & ~is_first] - 1] = True
    tokens = tokens[is_first]
    owners = owners[is_first]
    return tokens[~is_shared], owners[~is_shared], tokens[is_shared]
