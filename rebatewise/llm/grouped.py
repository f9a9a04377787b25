"""Arrow batches of sorted rows, cut where groups begin."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]
                 ) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """(rows, bounds): group i of the rows is bounds[i]:bounds[i + 1], and no group is cut.

    The rows must come sorted by the integer columns `keys`. Memory holds one batch
    and the group that it ends with.
    """
    def cuts(rows: pa.Table) -> np.ndarray:
        new = np.zeros(len(rows) - 1, bool)
        for k in keys:
            column = rows.column(k).to_numpy()
            new |= column[1:] != column[:-1]
        return np.concatenate([[0], np.flatnonzero(new) + 1, [len(rows)]])

    held: list[pa.Table] = []
    for batch in batches:
        if not len(batch):
            continue
        rows = pa.Table.from_batches([batch])
        if held and all(rows.column(k)[0] == held[0].column(k)[0] for k in keys) \
                and len(bounds := cuts(rows)) == 2:
            held.append(rows)  # still the same group
            continue
        rows = pa.concat_tables([*held, rows]).combine_chunks()
        bounds = cuts(rows)
        if len(bounds) > 2:
            yield rows.slice(0, int(bounds[-2])), bounds[:-1]
        held = [rows.slice(int(bounds[-2]))]
    if held:
        rows = pa.concat_tables(held).combine_chunks()
        yield rows, np.array([0, len(rows)])
