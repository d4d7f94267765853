"""Count pairs of frequency-ranked ids by direct addressing.

The pair matrix is split into square tiles. Ranking by frequency concentrates most pairs in a few dense
corner tiles, which get one counter per cell. Pairs in the sparse tiles are counted by sorting their coordinates.
"""

import numpy as np
import pyarrow as pa

from cabtrace.llm.arrays import gather, run_offsets

# A dense tile has at least one pair per this many cells, which keeps counter memory linear in the pair count.
_CELLS_PER_PAIR = 8


def count_pairs(
    left: np.ndarray, right: np.ndarray, side_bits: int = 8
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct pairs of non-negative 64-bit ids and their counts.

    A tile is the intersection of two *bands* of ``2 ** side_bits`` ids. Bands are dictionary-encoded, so a
    pair's address fits in one integer however large the ids are.
    """
    encoded = pa.array(np.concatenate([left, right]) >> side_bits).dictionary_encode()
    bands, (rows, columns) = (
        encoded.dictionary.to_numpy(),
        encoded.indices.to_numpy().reshape(2, -1),
    )
    side_mask = (1 << side_bits) - 1
    cell_bits = 2 * side_bits
    cells = (left & side_mask) << side_bits | right & side_mask

    dense_tiles, slots = _find_dense_tiles(
        rows, columns, len(bands), max(1, (1 << cell_bits) // _CELLS_PER_PAIR)
    )
    dense_indices = np.flatnonzero(slots >= 0)
    sparse_indices = np.flatnonzero(slots < 0)
    counters = np.bincount(
        gather(slots, dense_indices) << cell_bits | gather(cells, dense_indices)
    )
    nonzero = np.flatnonzero(counters > 0)
    dense_addresses = (
        dense_tiles[nonzero >> cell_bits] << cell_bits | nonzero & (1 << cell_bits) - 1
    )

    sparse_tiles = gather(rows, sparse_indices).astype(np.int64) * len(bands) + gather(
        columns, sparse_indices
    )
    sparse_addresses = np.sort(
        sparse_tiles << cell_bits | gather(cells, sparse_indices)
    )
    offsets = run_offsets(sparse_addresses)

    addresses = np.append(dense_addresses, sparse_addresses[offsets[:-1]])
    rows, columns = np.divmod(addresses >> cell_bits, max(1, len(bands)))
    return (
        bands[rows] << side_bits | addresses >> side_bits & side_mask,
        bands[columns] << side_bits | addresses & side_mask,
        np.append(counters[nonzero], np.diff(offsets)),
    )


def _find_dense_tiles(
    rows: np.ndarray, columns: np.ndarray, num_bands: int, min_pairs: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the dense tiles (at least ``min_pairs`` pairs) and each pair's index into them, or -1."""
    # Both bands of a dense tile must reach the threshold. Raise it so candidate tiles cannot outnumber pairs.
    min_pairs = max(min_pairs, int(np.sqrt(len(rows))))
    frequent_rows, row_indices = _find_frequent_values(rows, num_bands, min_pairs)
    frequent_columns, column_indices = _find_frequent_values(
        columns, num_bands, min_pairs
    )
    width = len(frequent_columns) + 1
    tile_indices = (row_indices + 1) * width + column_indices + 1
    pair_counts = np.bincount(
        tile_indices, minlength=(len(frequent_rows) + 1) * width
    ).reshape(-1, width)
    dense_rows, dense_columns = np.nonzero(pair_counts[1:, 1:] >= min_pairs)
    slots = np.full(pair_counts.shape, -1)
    slots[dense_rows + 1, dense_columns + 1] = np.arange(len(dense_rows))
    return frequent_rows[dense_rows] * num_bands + frequent_columns[
        dense_columns
    ], gather(slots.ravel(), tile_indices)


def _find_frequent_values(
    values: np.ndarray, size: int, min_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values below ``size`` seen at least ``min_count`` times, and each input's index into them or -1."""
    frequent = np.flatnonzero(np.bincount(values, minlength=size) >= min_count)
    indices = np.full(size, -1)
    indices[frequent] = np.arange(len(frequent))
    return frequent, indices[values]
