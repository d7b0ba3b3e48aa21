"""A position jump filter that compares each report with the last *accepted* report, called the anchor.

Each decision depends on the previous one, so a track must be scanned in order. Very long tracks can
still be processed in parallel with the same result. The study area is bounded, so after a time
*horizon* any report is reachable from any anchor. The entry anchor of a time block is therefore either
a report from the preceding horizon (the lookback window) or too old to affect the result.

1. Scan each block for all candidate entry anchors at once to map each to its exit anchor.
2. Scan these small transition tables, one per block, to resolve each block's actual entry anchor.
3. Filter each block starting from that anchor.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closequarters.functions.geo import (
    HALF_CIRCUMFERENCE_NM,
    MARGIN_NM,
    NM_PER_DEGREE,
    array_distance_nm,
)
from closequarters.operators.scans import partition_and_sort_groups, scan_groups
from closequarters.sources.workspace import stage
from closequarters.study import DEFAULT_STUDY, Study

MAX_REPORTS_PER_SCAN = 100_000
HORIZONS_PER_BLOCK = 4
FIXES_PER_CHUNK = 20_000
INITIAL_SEARCH_FIXES = 64

_FIX_COLUMNS = ("second", "lat", "lon")
_SENTINEL_ANCHOR = (-(2**62), 0.0, 0.0)


def apply_recursive_jump_filter(
    moving_df: DataFrame,
    study: Study = DEFAULT_STUDY,
    reports_per_walk: int = MAX_REPORTS_PER_SCAN,
) -> DataFrame:
    """Keep moving reports that meet the time gap and speed limits relative to the last accepted report.

    Tracks with more than ``reports_per_walk`` reports are split into time blocks.
    """
    fixes_df = stage(
        moving_df.groupBy(
            "mmsi", F.unix_seconds("event_time").alias("second"), "lat", "lon"
        ).agg(F.min("sog").alias("sog"))
    )
    hot_keys_df = (
        fixes_df.groupBy("mmsi")
        .count()
        .filter(F.col("count") > reports_per_walk)
        .select("mmsi")
    )
    blocks_df = fixes_df.selectExpr("*", "0L as block", "false as is_anchor")
    if not hot_keys_df.isEmpty():
        hot_keys_df = stage(hot_keys_df)
        anchored_df = _build_anchored_blocks(
            fixes_df.join(hot_keys_df, "mmsi", "left_semi"), study
        )
        blocks_df = blocks_df.join(hot_keys_df, "mmsi", "left_anti").unionByName(
            anchored_df
        )
    accepted_df = partition_and_sort_groups(
        blocks_df, ["mmsi", "block"], [*_FIX_COLUMNS, "sog", "is_anchor"]
    ).mapInArrow(
        partial(_filter_report_batches, study),
        "mmsi bigint, second bigint, lat double, lon double, sog double, "
        "gap_seconds bigint, implied_speed_knots double",
    )
    return accepted_df.selectExpr(
        "mmsi", "timestamp_seconds(second) as event_time", *accepted_df.columns[2:]
    )


def _build_anchored_blocks(fixes_df: DataFrame, study: Study) -> DataFrame:
    """Split fixes into time blocks and add each block's entry anchor as its earliest row."""
    crossing_hours = (
        min(2 * study.radius_nm, HALF_CIRCUMFERENCE_NM) / study.max_jump_speed_knots
    )
    horizon_seconds = (
        math.ceil(max(crossing_hours * 3600, study.min_jump_dt_seconds)) + 1
    )
    block_seconds = HORIZONS_PER_BLOCK * horizon_seconds
    block_expr = f"floor(second / {block_seconds})"
    with_lookback_df = fixes_df.selectExpr(
        "*",
        f"explode(sequence({block_expr}, floor((second + {horizon_seconds}) / {block_seconds}))) as block",
    ).selectExpr("*", f"block = {block_expr} as in_block")
    transitions_df = scan_groups(
        with_lookback_df,
        ["mmsi", "block"],
        [*_FIX_COLUMNS, "in_block"],
        partial(_compute_block_transitions, study),
        "second bigint, lat double, lon double, exit_second bigint, exit_lat double, exit_lon double",
    )
    anchors_df = scan_groups(
        transitions_df,
        ["mmsi"],
        transitions_df.columns[1:],
        _resolve_entry_anchors,
        "block bigint, second bigint, lat double, lon double",
    )
    return fixes_df.selectExpr(
        "*", f"{block_expr} as block", "false as is_anchor"
    ).unionByName(anchors_df.selectExpr("*", "0D as sog", "true as is_anchor"))


def _filter_report_batches(
    study: Study, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Filter all (mmsi, block) groups in each batch at once, carrying the last anchor into the next batch."""
    carryover = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*carryover, batch])
        group_keys = np.column_stack([rows["mmsi"], rows["block"]])
        is_group_start = np.append(
            True, (group_keys[1:] != group_keys[:-1]).any(axis=1)
        )
        fixes = np.column_stack([rows[name] for name in _FIX_COLUMNS])
        kept_indices = _find_kept_indices(study, fixes, is_group_start)

        kept_fixes = fixes[kept_indices]
        anchors = fixes[np.roll(kept_indices, 1)]
        is_first = is_group_start[kept_indices]
        gaps = np.where(is_first, 1, kept_fixes[:, 0] - anchors[:, 0]).astype(np.int64)
        speeds = array_distance_nm(*anchors[:, 1:].T, *kept_fixes[:, 1:].T) / (
            gaps / 3600
        )
        output = (
            rows.select(["mmsi", *_FIX_COLUMNS, "sog"])
            .take(kept_indices)
            .append_column("gap_seconds", pa.array(gaps, mask=is_first))
        )
        is_new = ~np.asarray(rows["is_anchor"])[kept_indices] & (
            kept_indices >= len(carryover)
        )
        yield output.append_column(
            "implied_speed_knots", pa.array(speeds, mask=is_first)
        ).filter(is_new)
        carryover = [rows.take(kept_indices[-1:])]


def _find_kept_indices(
    study: Study, fixes: np.ndarray, is_group_start: np.ndarray
) -> np.ndarray:
    """Return the indices of the fixes that pass the filter, given contiguous, sorted groups.

    Nearly every anchor accepts the first fix after the minimum time gap, so that check is vectorized over
    all fixes. A forward search runs only when the scan reaches an anchor that rejects its first candidate.
    """
    min_gap = math.ceil(min(max(study.min_jump_dt_seconds, 1), np.ptp(fixes[:, 0]) + 1))
    # Build a monotonic timeline on which each group starts exactly the minimum gap after the previous one ends.
    timeline = np.cumsum(
        np.where(
            is_group_start,
            min_gap,
            np.minimum(np.diff(fixes[:, 0], prepend=0), min_gap),
        )
    )
    first_candidates = np.searchsorted(timeline, timeline + min_gap)
    group_ends = np.append(np.flatnonzero(is_group_start), len(fixes))[
        np.cumsum(is_group_start)
    ]
    anchor_indices = np.flatnonzero(first_candidates < group_ends)
    successors = first_candidates.copy()
    successors[
        anchor_indices[
            ~_is_reachable(
                study,
                fixes[anchor_indices],
                fixes,
                first_candidates[anchor_indices, None],
            )[:, 0]
        ]
    ] = 0

    def find_successor(anchor_index: int) -> int:
        start = first_candidates[anchor_index] + 1
        search_size = INITIAL_SEARCH_FIXES
        while len(
            candidates := np.arange(
                start, min(start + search_size, group_ends[anchor_index])
            )
        ):
            (reachable,) = _is_reachable(
                study, fixes[anchor_index, None], fixes, candidates[None]
            )
            if reachable.any():
                return candidates[reachable.argmax()]
            start = start + search_size
            search_size = 2 * search_size
        return group_ends[anchor_index]

    kept_indices, anchor_index, successor_list = [], 0, successors.tolist()
    while anchor_index < len(successor_list):
        kept_indices.append(anchor_index)
        anchor_index = successor_list[anchor_index] or find_successor(anchor_index)
    return np.array(kept_indices)


def _compute_block_transitions(study: Study, rows: Iterator[tuple]) -> Iterator[tuple]:
    """Yield each candidate entry anchor of a block with its resulting exit anchor."""
    entry_anchors = exit_anchors = np.array([_SENTINEL_ANCHOR])
    for in_block, group in groupby(rows, itemgetter(3)):
        for chunk in batched(group, FIXES_PER_CHUNK):
            fixes = np.array(chunk)[:, :3]
            if in_block:
                exit_anchors = _advance_anchors(study, exit_anchors, fixes)
            else:
                # A candidate that accepts a later fix in the lookback window cannot be the entry anchor.
                candidates = np.vstack([entry_anchors[1:], fixes])
                entry_anchors = exit_anchors = np.vstack(
                    [
                        _SENTINEL_ANCHOR,
                        candidates[_find_first_accepted(study, candidates, fixes) < 0],
                    ]
                )
    for entry_anchor, exit_anchor in zip(entry_anchors.tolist(), exit_anchors.tolist()):
        yield int(entry_anchor[0]), *entry_anchor[1:], int(
            exit_anchor[0]
        ), *exit_anchor[1:]


def _advance_anchors(
    study: Study, anchors: np.ndarray, fixes: np.ndarray
) -> np.ndarray:
    """Return the final anchor for each starting anchor after filtering the sorted fixes."""
    successors = _find_first_accepted(study, fixes, fixes)
    chain_ends = np.where(successors < 0, np.arange(len(fixes)), successors)
    # Pointer jumping: each pass doubles the number of steps followed along each chain of accepted fixes.
    for _ in range(len(fixes).bit_length()):
        chain_ends = chain_ends[chain_ends]
    first_accepted = _find_first_accepted(study, anchors, fixes)
    return np.where(
        first_accepted[:, None] < 0, anchors, fixes[chain_ends[first_accepted]]
    )


def _find_first_accepted(
    study: Study, anchors: np.ndarray, fixes: np.ndarray
) -> np.ndarray:
    """Return the index of the first of the sorted fixes that each anchor accepts, or -1 if there is none.

    The search is vectorized over anchors. As fewer remain unresolved, each checks more fixes per iteration.
    """
    first_accepted = np.full(len(anchors), -1)
    next_candidates = np.searchsorted(
        fixes[:, 0], anchors[:, 0] + max(study.min_jump_dt_seconds, 1)
    )
    pending = np.flatnonzero(next_candidates < len(fixes))
    while len(pending):
        stride = len(fixes) // len(pending) + 1
        candidates = np.minimum(
            next_candidates[pending, None] + np.arange(stride), len(fixes) - 1
        )
        reachable = _is_reachable(study, anchors[pending], fixes, candidates)
        has_match = reachable.any(axis=1)
        first_accepted[pending[has_match]] = candidates[
            has_match, reachable[has_match].argmax(axis=1)
        ]
        next_candidates[pending] += stride
        pending = pending[~has_match & (next_candidates[pending] < len(fixes))]
    return first_accepted


def _is_reachable(
    study: Study, anchors: np.ndarray, fixes: np.ndarray, candidates: np.ndarray
) -> np.ndarray:
    """Check the fixes in each anchor's row of ``candidates`` against the speed limit, prefiltering on latitude."""
    hours = (fixes[:, 0][candidates] - anchors[:, :1]) / 3600
    lat_distance_nm = np.abs(fixes[:, 1][candidates] - anchors[:, 1:2]) * NM_PER_DEGREE
    reachable = lat_distance_nm <= hours * study.max_jump_speed_knots + MARGIN_NM
    nearby_indices = np.nonzero(reachable)
    speeds = (
        array_distance_nm(
            *anchors[nearby_indices[0], 1:].T, *fixes[candidates[nearby_indices], 1:].T
        )
        / hours[nearby_indices]
    )
    reachable[nearby_indices] = speeds <= study.max_jump_speed_knots
    return reachable


def _resolve_entry_anchors(passages: Iterator[tuple]) -> Iterator[tuple]:
    anchor = _SENTINEL_ANCHOR
    for block, rows in groupby(passages, itemgetter(0)):
        if anchor != _SENTINEL_ANCHOR:
            yield block, *anchor
        exit_by_entry = {row[1:4]: row[4:] for row in rows}
        # The current anchor is the later of the two only if the block has no reports of its own.
        anchor = max(anchor, exit_by_entry.get(anchor, exit_by_entry[_SENTINEL_ANCHOR]))
