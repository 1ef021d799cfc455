"""Python functions that run inside Spark tasks (Arrow-batched).

The module registers itself to be pickled by value, so executors run these
functions without having the package installed; they may only use the
standard library, pandas and what is passed to them.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Stands for "any amount"; stock is counted in thousandths.
NO_LIMIT = 1 << 62


def _folded(lines, state):
    """Fold stock over ``lines`` (product, slice, first stock, units) sorted by product,
    slice and sale position, going on from ``state``: the slice in progress as product,
    slice, first stock, stock left, and how far less or more first stock leaves all
    decisions as they are. Returns the slices that ended, the new state and whether
    each line was taken."""
    ended, taken = [], []
    for product, part, start, units in lines:
        if state is None or state[0] != product or state[1] != part:
            ended += [state] if state else []
            state = [product, part, start, start, NO_LIMIT, NO_LIMIT]
        left = state[3]
        fits = units < 0 or units <= left
        if not fits:
            state[5] = min(state[5], units - left)
        else:
            state[3] = left - units
            if units >= 0:
                state[4] = min(state[4], left - units)
        taken.append(fits)
    return ended, state, taken


FOLDED_COLUMNS = ["product_id", "slice", "start", "units"]


def fold_slices(batches):
    """Fold stock over each slice of a product's lines, from the stock in ``start``: a
    line is taken when it fits the stock left, which then falls by it; a negative line
    always raises it. One row for each slice: the stock it leaves (``end``), and by
    how much ``start`` may be lower (``down``) or higher (less than ``up``) without
    another decision."""
    import pandas as pd

    names = ["product_id", "slice", "start", "end", "down", "up"]
    state = None
    for pdf in batches:
        ended, state, _ = _folded(zip(*(pdf[c].tolist() for c in FOLDED_COLUMNS)), state)
        yield pd.DataFrame(ended, columns=names)
    yield pd.DataFrame([state] if state else [], columns=names)


def take_lines(batches):
    """The lines with ``taken``, whether the same fold takes them."""
    import pyarrow as pa

    state = None
    for batch in batches:
        _, state, taken = _folded(zip(*(batch[c].to_numpy(zero_copy_only=False).tolist() for c in FOLDED_COLUMNS)), state)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(taken, pa.bool_())], [*batch.schema.names, "taken"])


def carry_stock(pdf):
    """Carry a product's stock through its slices in order. A slice that was folded
    from another stock leaves as much more or less if its decisions stay the same;
    otherwise it is ``stale`` and has to be folded again from the new ``start``."""
    pdf = pdf.sort_values("slice")
    starts, stale, left = [], [], int(pdf["stock"].iloc[0])
    for start, end, down, up in zip(*(pdf[c].tolist() for c in ("start", "end", "down", "up"))):
        more = left - start
        same = -down <= more < up
        starts.append(left)
        stale.append(not same)
        left = end + more if same else end
    return pdf[["product_id", "slice"]].assign(start=starts, stale=stale)


PRICE_CALL_COLUMNS = ["request_id", "product_id", "requested_at", "amount", "until", "current_price", "known", "taken"]
PRICE_STATUS_COLUMNS = ["request_id", "product_id", "status", "logged_until", "logged_price"]
NO_PRICE_STATE = (None, None, None, None)


def _apply_price_change(call, state):
    """Apply one call (``PRICE_CALL_COLUMNS``) to its product's
    ``state = (price, last_at, last_id, last_key)``; returns the status row and
    the new state.

    A change older (by ``(requested_at, request_id)``) than the last applied
    one is 'late'. Otherwise the old price is the state's price (the current
    price when the product has no applied change yet); when it is not NULL
    it is logged as valid until ``until``, unless that key is already taken
    in the history or was logged last, in which case the change is
    'rejected'.
    """
    request_id, product_id, at, amount, until, current_price, known, taken = call
    price, last_at, last_id, last_key = state
    if not known:
        return (request_id, product_id, "unknown_product", None, None), state
    if last_id is not None and (at, request_id) < (last_at, last_id):
        return (request_id, product_id, "late", None, None), state
    old = price if last_id is not None else current_price
    logs = old is not None and old == old  # pandas may hold a missing price as NaN
    if logs and (taken or until == last_key):
        return (request_id, product_id, "rejected", None, None), state
    status = (request_id, product_id, "applied", until if logs else None, old if logs else None)
    return status, (amount if amount == amount else None, at, request_id, until if logs else last_key)


def _price_calls(pdf):
    return zip(*(pdf[c].tolist() for c in PRICE_CALL_COLUMNS))


def price_change_state(key, frames, state):
    """Streaming state function: one product's calls of a micro-batch, in
    request-id order, against the product's state."""
    import pandas as pd

    rows = pd.concat(list(frames), ignore_index=True).sort_values("request_id")
    out, now = [], state.get if state.exists else NO_PRICE_STATE
    for call in _price_calls(rows):
        status, now = _apply_price_change(call, now)
        out.append(status)
    state.update(tuple(v.to_pydatetime() if isinstance(v, pd.Timestamp) else v for v in now))
    yield pd.DataFrame(out, columns=PRICE_STATUS_COLUMNS)


def price_change_fold(batches):
    """The same per-product logic over calls sorted by product and request
    id, one product after another, carrying one state across Arrow batches."""
    import pandas as pd

    current, state = None, NO_PRICE_STATE
    for pdf in batches:
        out = []
        for call in _price_calls(pdf):
            if call[1] != current:
                current, state = call[1], NO_PRICE_STATE
            status, state = _apply_price_change(call, state)
            out.append(status)
        yield pd.DataFrame(out, columns=PRICE_STATUS_COLUMNS)
