"""Reading of sorted rows in batches that keep equal keys together."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd


def whole_runs(batches: Iterator[pd.DataFrame], keys: list[str], min_rows: int = 1) -> Iterator[pd.DataFrame]:
    """Regroup batches of rows sorted by ``keys`` so that no key is spread over two of them."""
    held: list[pd.DataFrame] = []
    rows = 0
    for batch in batches:
        if not len(batch):
            continue
        last = batch[keys].iloc[-1]
        cut = len(batch) - int((batch[keys] == last).all(axis=1).to_numpy()[::-1].cumprod().sum())
        if held and cut == 0 and not (held[-1][keys].iloc[-1] == last).all():
            whole, held, rows = held, [], 0  # the batch is one run and does not go on from what is held
            yield pd.concat(whole, ignore_index=True)
        if cut and rows + cut >= min_rows:
            yield pd.concat([*held, batch.iloc[:cut]], ignore_index=True)
            held, rows = [batch.iloc[cut:]], len(batch) - cut
        else:
            held.append(batch)
            rows += len(batch)
    if held:
        yield pd.concat(held, ignore_index=True)
