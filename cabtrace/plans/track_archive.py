"""Archive the ping store as simplified tracks from which every position can be reconstructed.

Pings are grouped by vendor, weekday, fare and tip. A *track* is a run of consecutive seconds in each of
which the group has exactly one distinct position. Runs are detected per time block, so a common fare
does not become a hot key.

A *segment* is all or part of a track. An aggregation checks whether its endpoints alone meet the
tolerance, regardless of its length. Only segments that fail this check are sent to Python workers, and
long ones are first split into blocks.
"""

from collections.abc import Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial, reduce
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    col,
    collect_list,
    count,
    expr,
    get,
    greatest,
    isnull,
    lag,
    lit,
    max_by,
    posexplode,
    size,
    sort_array,
    struct,
    timestamp_seconds,
    transform,
    unix_micros,
    unix_seconds,
    when,
)

from cabtrace.functions.clock import HOUR, SECOND_US
from cabtrace.functions.geo import (
    METRES_PER_DEGREE,
    interpolate,
    is_valid_position,
    haversine_metres,
)
from cabtrace.functions.numbers import floor_div
from cabtrace.operators.expand import explode_range, split_intervals
from cabtrace.operators.joins import join_null_safe, join_lookup
from cabtrace.operators.ordered import merge_runs
from cabtrace.sources.scratch import materialize, release, staged
from cabtrace.sources.tables import overwrite
from cabtrace.workers import distribute_package

GROUP = ["vendor_id", "day_of_week", "fare_amount", "tip_amount"]

_TRACK_KEYS = [*GROUP, "track"]
_SEGMENT_KEYS = [*_TRACK_KEYS, "first", "last"]
# A track simplified in blocks retains at most this multiple of the optimal point count.
_MAX_EXCESS = 3
_BLOCK_GROWTH = 8

# The tolerance circle is approximated by an inscribed polygon with this many sides, under 1% narrower.
_POLYGON_SIDES = 32
_INITIAL_LOOKAHEAD = 32


class ArchiveToleranceError(RuntimeError):
    """A point reconstructed from the archive is missing or exceeds the distance tolerance."""


def archive_tracks(
    pings: DataFrame, path: str, metres: float = 5.0, block: int = HOUR
) -> DataFrame:
    """Write the archive, validate it against the pings, and return the stored rows.

    Each track retains its endpoints and the fewest interior points needed to interpolate the rest by
    time to within ``metres``. ``dropped_after`` counts the points dropped before the next retained one.
    Positions that share a group and second with another belong to no track and are all retained.

    A track that needs interior points and lasts over ``block`` seconds is simplified in blocks of that
    length, and retains at most three times the optimal point count. If that bound cannot be verified,
    the track is retried with larger blocks.
    """
    if metres <= 0 or block < 2:
        raise ValueError("metres must be positive, and block at least 2")
    second = floor_div(unix_micros("timestamp"), SECOND_US).alias("second")
    points = materialize(
        pings.filter(is_valid_position())
        .select(*GROUP, second, "lat", "lon")
        .distinct(),
        "points",
    )
    seconds = points.groupBy(*GROUP, "second").agg(
        count("*").alias("n"), F.min("lat").alias("lat"), F.min("lon").alias("lon")
    )
    seconds = materialize(seconds, "seconds")
    track_points = seconds.filter("n = 1").drop("n")
    ambiguous = seconds.filter("n > 1").select(*GROUP, "second")
    untracked = join_lookup(
        points, ambiguous, [*GROUP, "second"], "left_semi", ["lat", "lon"]
    )

    distribute_package(pings.sparkSession)
    tracks = merge_runs(
        track_points.selectExpr(*GROUP, "second AS first", "second AS last"),
        GROUP,
        1,
        HOUR,
        {},
    )
    with ExitStack() as scratch:
        segments = _TrackSimplifier(track_points, metres, scratch).thin(
            tracks.withColumn("track", col("first")), block
        )
        rows = _distinct_retained_points(segments).unionByName(
            untracked.withColumn("dropped_after", lit(0).cast("long"))
        )
        timestamp = timestamp_seconds("second").alias("timestamp")
        archive = overwrite(
            rows.select(*GROUP, timestamp, "lat", "lon", "dropped_after"), path
        )

    reconstructed = redraw(archive).withColumnsRenamed(
        {"lat": "drawn_lat", "lon": "drawn_lon"}
    )
    compared = join_null_safe(track_points, reconstructed, [*GROUP, "second"], "left")
    within_tolerance = (
        haversine_metres("lat", "lon", "drawn_lat", "drawn_lon") <= metres
    )
    violation_count = compared.filter(isnull("drawn_lat") | ~within_tolerance).count()
    release(points, seconds)
    if violation_count:
        raise ArchiveToleranceError(
            f"{violation_count} points are over {metres} m from the tracks in {path}"
        )
    return archive


def redraw(archive: DataFrame) -> DataFrame:
    """Reconstruct every position, with its epoch ``second``, from the archive alone."""
    retained = archive.withColumn("second", unix_seconds("timestamp"))
    starts = retained.filter("dropped_after > 0").withColumn(
        "until", expr("second + dropped_after + 1")
    )
    ends = retained.select(*GROUP, "second", "lat", "lon").toDF(
        *GROUP, "until", "next_lat", "next_lon"
    )
    segments = join_null_safe(starts, ends, [*GROUP, "until"], "inner")
    fraction = expr("(between - second) / (until - second)")
    interpolated = explode_range(
        segments, col("second") + 1, "until", "between"
    ).select(
        *GROUP,
        "between",
        *(interpolate(axis, f"next_{axis}", fraction) for axis in ("lat", "lon")),
    )
    return retained.select(*GROUP, "second", "lat", "lon").union(interpolated)


@dataclass(frozen=True)
class _TrackSimplifier:
    """Selects which ``points`` to retain. A segment is keyed by its group, the first second of its ``track``,
    and its own ``first`` and ``last`` second. Intermediate tables are released when ``scratch`` is closed.
    """

    points: DataFrame
    metres: float
    scratch: ExitStack

    def thin(self, tracks: DataFrame, block: int) -> DataFrame:
        """Return segments that fully cover the tracks, each with its retained points in ``kept``."""
        simplified = self._settle(tracks, block)
        long_tracks = simplified.filter("kept IS NULL")
        if long_tracks.isEmpty():
            return simplified
        segments = self._in_blocks(long_tracks, block)
        min_points = 2 + greatest(F.sum("needed"), lit(1))
        excess_ratio = (1 + F.sum(size("kept") - 1)) / min_points
        track_stats = segments.groupBy(*_TRACK_KEYS).agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            excess_ratio.alias("excess"),
        )
        to_retry = self._store(track_stats.filter(col("excess") > _MAX_EXCESS))
        accepted = join_null_safe(
            segments, to_retry.select(*_TRACK_KEYS), _TRACK_KEYS, "left_anti"
        )
        result = simplified.filter("kept IS NOT NULL").unionByName(accepted)
        return (
            result
            if to_retry.isEmpty()
            else result.unionByName(self.thin(to_retry, _BLOCK_GROWTH * block))
        )

    def _in_blocks(self, tracks: DataFrame, block: int) -> DataFrame:
        """Retain each block's required interior points, then simplify the gaps across block boundaries."""
        blocks = split_intervals(tracks.select(*_SEGMENT_KEYS), "first", "last", block)
        blocks = blocks.selectExpr(
            *_TRACK_KEYS, "part_start AS first", "part_stop AS last"
        )
        interiors = self._settle(blocks, block, with_bounds=True).filter(
            "size(kept) > 2"
        )
        interiors = interiors.withColumn("kept", expr("slice(kept, 2, size(kept) - 2)"))
        anchors = tracks.selectExpr(
            *_TRACK_KEYS, "stack(2, first, first, last, last) AS (first, last)"
        ).union(
            interiors.select(
                *_TRACK_KEYS, array_min("kept.second"), array_max("kept.second")
            )
        )
        prev_end = (
            lag("last")
            .over(Window.partitionBy(*_TRACK_KEYS).orderBy("first"))
            .alias("since")
        )
        gaps = (
            anchors.select(*_TRACK_KEYS, prev_end, "first")
            .filter("since IS NOT NULL")
            .toDF(*_SEGMENT_KEYS)
        )

        # Alternate splits: the farthest point finds corners; the middle block boundary bounds the iterations.
        split_exprs = cycle(
            ["farthest", f"floor((first + last + {block}) / {2 * block}) * {block}"]
        )
        results = [interiors]
        while not gaps.isEmpty():
            simplified = self._settle(gaps, block)
            split_at = next(split_exprs)
            results.append(simplified.filter("kept IS NOT NULL"))
            halves_expr = (
                f"stack(2, first, {split_at}, {split_at}, last) AS (first, last)"
            )
            gaps = simplified.filter("kept IS NULL").selectExpr(
                *_TRACK_KEYS, halves_expr
            )
        return reduce(DataFrame.unionByName, results)

    def _settle(
        self, segments: DataFrame, block: int, with_bounds: bool = False
    ) -> DataFrame:
        """Simplify each segment into ``kept``, null if it needs interior points and is longer than a block.

        ``needed`` is a lower bound on the points that any archive of the whole track retains inside the segment.
        """
        measured = self._store(self._measure(segments.select(*_SEGMENT_KEYS)))
        needs_search = isnull("kept") & (col("last") - col("first") <= block)
        skipped = measured.filter(~needs_search).withColumn("needed", lit(0))
        if measured.filter(needs_search).isEmpty():
            return skipped
        sorted_points = sort_array(collect_list(struct("second", "lat", "lon"))).alias(
            "points"
        )
        polylines = (
            self._points_of(measured.filter(needs_search))
            .groupBy(*_SEGMENT_KEYS, "farthest")
            .agg(sorted_points)
        )
        schema = polylines.withColumns(
            {"places": array(lit(0)), "needed": lit(0)}
        ).schema
        simplified = polylines.mapInArrow(
            partial(_simplify_batches, self.metres, with_bounds), schema
        )
        simplified = simplified.withColumn(
            "kept", transform("places", lambda idx: col("points")[idx])
        )
        return skipped.unionByName(self._store(simplified.drop("points", "places")))

    def _measure(self, segments: DataFrame) -> DataFrame:
        """Set ``kept`` to the endpoints if within tolerance, else ``farthest`` to the second of maximum error."""
        for bound_col, point_col in (("first", "head"), ("last", "tail")):
            endpoints = self.points.selectExpr(
                *GROUP, f"second AS {bound_col}", "lat", "lon"
            )
            point = struct(col(bound_col).alias("second"), "lat", "lon")
            segments = join_null_safe(segments, endpoints, [*GROUP, bound_col], "inner")
            segments = segments.withColumn(point_col, point).drop("lat", "lon")
        fraction = expr("(second - first) / greatest(last - first, 1)")
        interpolated = (
            interpolate(f"head.{axis}", f"tail.{axis}", fraction)
            for axis in ("lat", "lon")
        )
        offset = when(
            expr("first < second AND second < last"),
            haversine_metres("lat", "lon", *interpolated),
        )
        grouped = (
            self._points_of(segments)
            .withColumn("offset", offset)
            .groupBy(*_SEGMENT_KEYS, "head", "tail")
        )
        farthest = when(F.max("offset") > self.metres, max_by("second", "offset"))
        retained = when(isnull("farthest"), array("head", "tail"))
        return grouped.agg(farthest.alias("farthest")).select(
            *_SEGMENT_KEYS, "farthest", retained.alias("kept")
        )

    def _points_of(self, segments: DataFrame) -> DataFrame:
        seconds = explode_range(segments, "first", col("last") + 1, "second")
        # Force a sort-merge join: the optimizer estimates the segments as small, but they explode to every point.
        return join_null_safe(
            self.points, seconds.hint("merge"), [*GROUP, "second"], "inner"
        )

    def _store(self, df: DataFrame) -> DataFrame:
        return self.scratch.enter_context(staged(df, "stretches"))


def _distinct_retained_points(segments: DataFrame) -> DataFrame:
    """Return the retained points, deduplicating endpoints shared by adjacent segments."""
    exploded = segments.select(*GROUP, "kept", posexplode("kept").alias("nth", "point"))
    gap = get("kept", col("nth") + 1)["second"] - col("point.second") - 1
    points = exploded.select(*GROUP, "point.*", greatest(gap, lit(0)).alias("gap"))
    return points.groupBy(*GROUP, "second", "lat", "lon").agg(
        F.max("gap").alias("dropped_after")
    )


def _simplify_batches(
    metres: float, with_bounds: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        polylines = [
            [points.values.field(axis).to_numpy() for axis in ("lat", "lon")]
            for points in batch["points"]
        ]
        indices = pa.array(
            [simplify_track(*line, metres) for line in polylines], pa.list_(pa.int32())
        )
        lower_bounds = pa.array(
            [
                interior_points_lower_bound(*line, metres) if with_bounds else 0
                for line in polylines
            ],
            pa.int32(),
        )
        yield batch.append_column("places", indices).append_column(
            "needed", lower_bounds
        )


def simplify_track(lats: np.ndarray, lons: np.ndarray, metres: float) -> list[int]:
    """Return the indices of the points to retain, including both endpoints."""
    # Scale longitude at the latitude closest to the equator, so distances are never underestimated.
    projections = _project_onto_normals(lats, lons, np.clip(0, lats.min(), lats.max()))
    return _find_shortest_path(
        projections,
        metres * np.cos(np.pi / _POLYGON_SIDES) * (1 - 1e-6),
        [0],
        len(lats) - 1,
    )


def interior_points_lower_bound(
    lats: np.ndarray, lons: np.ndarray, metres: float
) -> int:
    """Return a lower bound on the interior points a segment must retain, regardless of the rest of the track.

    Points within ``metres`` of one line are within twice that of the line between the outermost two.
    So, scanning from either end, a point must be retained before that check first fails, and a path of
    retained points must connect those two.
    """
    projections = _project_onto_normals(lats, lons, np.abs(lats).max())
    tolerance = metres * (1 + 1e-3)
    indices = np.arange(1, len(lats))
    unreachable_fwd, unreachable_rev = (
        np.setdiff1d(indices, _find_reachable_points(ordered, 0, 2 * tolerance))
        for ordered in (projections, projections[::-1])
    )
    if not (len(unreachable_fwd) and len(unreachable_rev)):
        return min(1, len(unreachable_fwd) + len(unreachable_rev))
    return len(
        _find_shortest_path(
            projections,
            tolerance,
            list(range(1, unreachable_fwd[0])),
            len(lats) - unreachable_rev[0],
        )
    )


def _project_onto_normals(
    lats: np.ndarray, lons: np.ndarray, scale_lat: float
) -> np.ndarray:
    """Project each point onto the polygon's edge normals, in metres, scaling longitude at ``scale_lat``."""
    angles = np.linspace(0, 2 * np.pi, _POLYGON_SIDES, endpoint=False)
    lon_scale = np.cos(np.radians(scale_lat))
    return METRES_PER_DEGREE * (
        np.outer(lats, np.sin(angles)) + np.outer(lons * lon_scale, np.cos(angles))
    )


def _find_shortest_path(
    projections: np.ndarray, tolerance: float, starts: list[int], goal: int
) -> list[int]:
    """Find the path with the fewest points from any of ``starts`` to ``goal`` or beyond, by breadth-first search."""
    predecessors = np.full(len(projections), -1)
    frontier = starts
    predecessors[starts] = starts
    while max(frontier) < goal:
        next_frontier = []
        for start in sorted(frontier, reverse=True):
            reachable = _find_reachable_points(projections, start, tolerance)
            unvisited = reachable[predecessors[reachable] < 0]
            predecessors[unvisited] = start
            next_frontier += unvisited.tolist()
            if reachable[-1] >= goal:
                break
        frontier = next_frontier
    path = [max(frontier)]
    while predecessors[path[-1]] != path[-1]:
        path.append(int(predecessors[path[-1]]))
    return path[::-1]


def _find_reachable_points(
    projections: np.ndarray, start: int, tolerance: float
) -> np.ndarray:
    """Return the indices reachable from ``start`` at constant velocity with all points between within tolerance.

    Each point bounds that velocity in every direction. The search stops once the bounds are infeasible.
    """
    lookahead = _INITIAL_LOOKAHEAD
    while True:
        displacements = (
            projections[start + 1 : start + 1 + lookahead] - projections[start]
        )
        elapsed = np.arange(1, len(displacements) + 1)[:, None]
        bounds = np.minimum.accumulate((displacements + tolerance) / elapsed)
        if (
            len(displacements) < lookahead
            or (bounds[-1] + np.roll(bounds[-1], _POLYGON_SIDES // 2) < 0).any()
        ):
            return (
                start
                + 1
                + np.flatnonzero((displacements / elapsed <= bounds).all(axis=1))
            )
        lookahead *= 4
