"""Sparse count matrices in compressed sparse row (CSR) format, with matrix multiplication."""

from dataclasses import dataclass

import numpy as np

from stackwatch.llm.batches import counts_to_offsets, concat_ranges, run_starts


@dataclass(frozen=True)
class Csr:
    """A CSR matrix. Row ``i`` stores its ascending ``columns`` and their ``values`` at ``offsets[i]:offsets[i + 1]``."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    n_columns: int

    @classmethod
    def of_runs(cls, lengths: np.ndarray) -> "Csr":
        """Build the incidence matrix between consecutive runs of the given lengths and the positions they cover."""
        offsets = counts_to_offsets(lengths)
        return cls(
            offsets,
            np.arange(offsets[-1]),
            np.ones(offsets[-1], np.int32),
            int(offsets[-1]),
        )

    @property
    def n_rows(self) -> int:
        return len(self.offsets) - 1

    def rows(self) -> np.ndarray:
        """Return the row index of each stored entry."""
        return np.repeat(np.arange(self.n_rows), np.diff(self.offsets))

    def transposed(self) -> "Csr":
        order = np.argsort(self.columns, kind="stable")
        offsets = counts_to_offsets(np.bincount(self.columns, minlength=self.n_columns))
        return Csr(
            offsets, self.rows().take(order), self.values.take(order), self.n_rows
        )

    def __matmul__(self, other: "Csr") -> "Csr":
        """Multiply using Gustavson's algorithm: each output row is a weighted sum of rows of ``other``.

        All rows are expanded at once. Partial products are accumulated by merge sort, which is linear on nearly
        sorted input.
        """
        starts = other.offsets.take(self.columns)
        lengths = np.diff(other.offsets).take(self.columns)
        rows = self.rows()
        factors = self.values
        other_indices = starts
        if (lengths != 1).any():
            rows = np.repeat(rows, lengths)
            factors = np.repeat(factors, lengths)
            other_indices = concat_ranges(starts, lengths)
        columns = other.columns.take(other_indices)
        flat_indices = rows * other.n_columns + columns
        order = np.argsort(flat_indices, kind="stable")
        group_starts = run_starts(flat_indices.take(order))
        prefix_sums = counts_to_offsets(
            (factors * other.values.take(other_indices)).take(order)
        )
        unique_indices = order.take(group_starts)
        sums = np.diff(prefix_sums.take(group_starts), append=prefix_sums[-1])
        offsets = counts_to_offsets(
            np.bincount(rows.take(unique_indices), minlength=self.n_rows)
        )
        return Csr(offsets, columns.take(unique_indices), sums, other.n_columns)
