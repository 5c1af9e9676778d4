"""Partial aggregations over a single bucket of sales, bucketed by customer or order id.

A bucket has a ``<dimension>_label`` column per dimension, and month and day indices in ``month_time`` and ``day_time``.
Ids are disjoint across buckets, so distinct counts are additive and a global top-k customer is in its bucket's top k.
"""

import sys
from collections.abc import Iterator, Mapping, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_NEVER_SEEN = -(2**40)
_LABELS = {
    "filter_value": "filter_column",
    "split_value": "split",
    "group_value": "dimension",
}


def count_id_occurrences(
    bucket: pa.Table, id_column: str, shapes: Sequence[Mapping]
) -> Iterator[pa.RecordBatch]:
    """Count distinct ``ids`` by query shape, group, ``time`` and ``gap`` since the id last occurred in that group.

    Gaps are capped at the shape's ``longest`` period; ids with no previous occurrence also get that value.
    """
    for shape_index, shape in enumerate(shapes):
        time_field = pc.field(shape["clock"])
        labels = {output: f"{shape[name]}_label" for output, name in _LABELS.items()}
        rows = bucket.select(list({id_column, shape["clock"], *labels.values()}))
        rows = rows.filter(
            (time_field >= shape["first"]) & (time_field <= shape["last"])
        )
        if not rows.num_rows:
            continue
        times = _to_int64_array(rows[shape["clock"]])
        group_keys = _encode_composite_key(
            *(_dictionary_encode(rows[name]) for name in set(labels.values()))
        )
        gaps = np.minimum(
            times
            - _lag_times(
                _encode_composite_key(group_keys, _dictionary_encode(rows[id_column])),
                times,
            ),
            shape["longest"],
        )
        cell_ids, sample_indices = _numbered(
            _encode_composite_key(group_keys, times, gaps)
        )
        is_first = gaps[sample_indices] > 0
        sample_indices, counts = (
            sample_indices[is_first],
            np.bincount(cell_ids)[is_first],
        )
        result_columns = {
            "shape": np.full(len(sample_indices), shape_index),
            "time": times[sample_indices],
            "gap": gaps[sample_indices],
            "ids": counts,
        }
        yield from pa.table(
            result_columns
            | {
                output: rows[name].take(sample_indices)
                for output, name in labels.items()
            }
        ).to_batches()


def select_top_customers(
    bucket: pa.Table,
    rankings: pa.Table,
    sum_columns: Mapping[str, str],
    id_columns: Mapping[str, str],
) -> pa.Table:
    """Return the bucket's top ``length`` customers and their totals per ranking and ``split_value``.

    ``sum_columns`` maps each column (in hundredths) to its non-null count's name; ``id_columns`` maps each distinct
    count's name to its id column.
    """
    agg_names = ["row_count", *sum_columns, *sum_columns.values(), *id_columns]
    label_fields = [("split_value", pa.string()), ("group_value", pa.string())]
    schema = pa.schema(
        [
            ("ranking_id", pa.int64()),
            *label_fields,
            *((name, pa.int64()) for name in agg_names),
        ]
    )
    results = [schema.empty_table()]
    selection_key = itemgetter("clock", "filter_column", "filter_value", "split")
    period_key = itemgetter("first", "last")
    sorted_rankings = sorted(
        rankings.to_pylist(),
        key=lambda ranking: (selection_key(ranking), period_key(ranking)),
    )
    if not bucket.num_rows:
        return results[0]

    customers = pc.dictionary_encode(bucket["customer_id_label"].combine_chunks())
    customer_ordinals = _to_int64_array(pc.rank(customers.dictionary))[
        _to_int64_array(customers.indices)
    ]
    agg_inputs = [
        *(bucket[name].fill_null(0) for name in sum_columns),
        *(bucket[name].is_valid() for name in sum_columns),
    ]
    addends = np.stack(
        [np.ones(bucket.num_rows, np.int64), *map(_to_int64_array, agg_inputs)]
    )
    id_codes = [_dictionary_encode(bucket[column]) for column in id_columns.values()]
    for (
        time_column,
        filter_column,
        filter_value,
        split,
    ), selection_rankings in groupby(sorted_rankings, selection_key):
        mask = pc.and_(
            pc.equal(bucket[f"{filter_column}_label"], filter_value),
            bucket[time_column].is_valid(),
        )
        row_indices = _to_int64_array(pc.indices_nonzero(mask))
        if not len(row_indices):
            continue
        row_indices = row_indices[
            np.argsort(
                _to_int64_array(bucket[time_column].take(row_indices)), kind="stable"
            )
        ]
        times, split_codes = _to_int64_array(
            bucket[time_column].take(row_indices)
        ), _dictionary_encode(bucket[f"{split}_label"].take(row_indices))
        group_ids, sample_indices = _numbered(
            _encode_composite_key(split_codes, customer_ordinals[row_indices])
        )
        previous_times = [
            np.where(
                codes[row_indices] < 0,
                times,
                _lag_times(_encode_composite_key(group_ids, codes[row_indices]), times),
            )
            for codes in id_codes
        ]
        selected_addends = addends.take(row_indices, axis=1)
        chunks = []
        for (first, last), period_rankings in groupby(selection_rankings, period_key):
            period_slice = slice(*np.searchsorted(times, [first, last + 1]))
            new_id_flags = [
                (previous[period_slice] < first).astype(np.int64)
                for previous in previous_times
            ]
            totals = np.zeros((len(agg_names), len(sample_indices)), np.int64)
            for total, values in zip(
                totals, [*selected_addends[:, period_slice], *new_id_flags]
            ):
                np.add.at(total, group_ids[period_slice], values)
            nonempty_groups = np.flatnonzero(totals[0])
            split_bounds = [
                0,
                *np.flatnonzero(np.diff(split_codes[sample_indices[nonempty_groups]]))
                + 1,
                len(nonempty_groups),
            ]
            for ranking in period_rankings:
                total, non_null_count = (
                    totals[agg_names.index(ranking[name])][nonempty_groups]
                    for name in ("total", "known")
                )
                value = total / (
                    np.maximum(non_null_count, 1) * 100 if ranking["is_mean"] else 100
                )
                sort_keys = np.where(
                    non_null_count > 0, -ranking["sign"] * value, np.inf
                )
                top_per_split = [
                    start + _smallest_k_indices(sort_keys[start:end], ranking["length"])
                    for start, end in pairwise(split_bounds)
                ]
                top_groups = nonempty_groups[np.concatenate(top_per_split)]
                ranking_id_column = np.full(len(top_groups), ranking["ranking_id"])
                chunks.append(
                    np.vstack(
                        [
                            ranking_id_column,
                            row_indices[sample_indices[top_groups]],
                            totals[:, top_groups],
                        ]
                    )
                )
        ranking_ids, top_row_indices, *totals = np.ascontiguousarray(np.hstack(chunks))
        labels = [
            bucket[f"{name}_label"].take(top_row_indices)
            for name in (split, "customer_id")
        ]
        results.append(pa.table([ranking_ids, *labels, *totals], schema=schema))
    return pa.concat_tables(results)


def _smallest_k_indices(values: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` smallest values, breaking ties by lowest index."""
    if len(values) <= k:
        return np.arange(len(values))
    threshold = np.partition(values, k - 1)[k - 1]
    smaller_indices = np.flatnonzero(values < threshold)
    return np.concatenate(
        [
            smaller_indices,
            np.flatnonzero(values == threshold)[: k - len(smaller_indices)],
        ]
    )


def _lag_times(keys: np.ndarray, times: np.ndarray) -> np.ndarray:
    """For each row, return the time of the previous row with the same key, or ``_NEVER_SEEN``."""
    order = np.argsort(_encode_composite_key(keys, times))
    repeat_indices = np.flatnonzero(np.diff(keys[order]) == 0)
    previous_times = np.full(len(keys), _NEVER_SEEN)
    previous_times[order[repeat_indices + 1]] = times[order[repeat_indices]]
    return previous_times


def _encode_composite_key(*columns: np.ndarray) -> np.ndarray:
    """Encode the columns as one integer key per row, preserving lexicographic order."""
    keys = columns[0] - columns[0].min()
    for column in columns[1:]:
        radix = int(np.ptp(column)) + 1
        if (int(keys.max()) + 1) * radix >= 2**63:
            keys, _ = _numbered(keys)
        keys = keys * radix + (column - column.min())
    return keys


def _numbered(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's zero-based dense rank, and one representative row index per distinct key."""
    unique_keys, ranks = np.unique(keys, return_inverse=True)
    sample_indices = np.empty(len(unique_keys), np.int64)
    sample_indices[ranks] = np.arange(len(keys))
    return ranks, sample_indices


def _dictionary_encode(column: pa.ChunkedArray) -> np.ndarray:
    """Encode each distinct value as an integer, with -1 for null."""
    return _to_int64_array(
        pc.dictionary_encode(column.combine_chunks()).indices.fill_null(-1)
    )


def _to_int64_array(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return column.cast(pa.int64()).to_numpy()
