"""Rebalance empty taxis from zones with a surplus to zones with a deficit.

Spark aggregates trips to one net balance per hour and zone. Each hour is then a transportation problem
whose size depends only on the number of zones. The hours are solved exactly and in parallel.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull

from cabtrace.functions.clock import HOUR, to_timestamp_ntz
from cabtrace.functions.geo import EARTH_RADIUS_METRES
from cabtrace.functions.numbers import floor_to
from cabtrace.operators.joins import broadcast_if_small
from cabtrace.operators.trips import with_derived_columns
from cabtrace.operators.zone_map import join_both_ends, zone_centres
from cabtrace.workers import distribute_package

_MOVES_SCHEMA = (
    "hour bigint, from_locationid int, to_locationid int, taxis bigint, metres double"
)


def plan_empty_moves(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the number of ``taxis`` to move between zones each hour, minimizing total distance.

    A zone's surplus is its drop-offs minus its pickups in that hour. The number moved is the smaller of
    total surplus and total deficit. Trips missing either timestamp or either zone centre are ignored.
    """
    centres = zone_centres(zones)
    valid_trips = with_derived_columns(trips).filter(isnotnull("duration_seconds"))
    endpoints = join_both_ends(
        valid_trips, centres.select("locationid"), "left_semi"
    ).selectExpr(
        "stack(2, pickup_second, pulocationid, -1, dropoff_second, dolocationid, 1) "
        "AS (second, locationid, change)"
    )
    balances = endpoints.groupBy(
        floor_to("second", HOUR).alias("hour"), "locationid"
    ).agg(F.sum("change").alias("net"))
    imbalances = balances.filter("net != 0").join(
        broadcast_if_small(centres), "locationid"
    )
    distribute_package(trips.sparkSession)
    # Each hour is small but slow to solve, so fix the partition count to prevent AQE coalescing.
    by_hour = imbalances.repartition(
        trips.sparkSession.sparkContext.defaultParallelism, "hour"
    ).groupBy("hour")
    moves = by_hour.applyInArrow(_plan_hour, _MOVES_SCHEMA)
    return moves.select(
        to_timestamp_ntz("hour").alias("hour_start"), *moves.columns[1:]
    )


def _plan_hour(balances: pa.Table) -> pa.Table:
    balances = balances.sort_by("locationid")
    hour, zone, net, lat, lon = (
        balances[name].to_numpy()
        for name in ("hour", "locationid", "net", "lat", "lon")
    )
    sources = np.flatnonzero(net > 0)
    sinks = np.flatnonzero(net < 0)
    lat, lon = np.radians(lat), np.radians(lon)
    lat_term, lon_term = (
        np.sin((axis[sources, None] - axis[sinks]) / 2) ** 2 for axis in (lat, lon)
    )
    haversine = lat_term + np.outer(np.cos(lat[sources]), np.cos(lat[sinks])) * lon_term
    metres = 2 * EARTH_RADIUS_METRES * np.arcsin(np.sqrt(np.minimum(haversine, 1)))
    flow = solve_min_cost_flow(net[sources], -net[sinks], metres)
    move_indices = rows, columns = np.nonzero(flow)
    return pa.table(
        [
            np.full(len(rows), hour[0]),
            zone[sources[rows]],
            zone[sinks[columns]],
            flow[move_indices],
            metres[move_indices],
        ],
        names=["hour", "from_locationid", "to_locationid", "taxis", "metres"],
    )


def solve_min_cost_flow(
    supply: np.ndarray, demand: np.ndarray, costs: np.ndarray
) -> np.ndarray:
    """Return the minimum-cost maximum flow from supply to demand, using successive shortest paths."""
    if supply.sum() > demand.sum():
        return solve_min_cost_flow(demand, supply, costs.T).T
    flow = np.zeros(costs.shape, np.int64)
    capacity = demand.copy()
    # Sink potentials ensure that each source's current routes have its lowest reduced cost.
    potentials = np.zeros(len(demand))
    for source, remaining in enumerate(supply.tolist()):
        while remaining:
            sink, path = _find_augmenting_path(
                source, flow, capacity, costs, potentials
            )
            amount = min(
                remaining,
                capacity[sink],
                *(flow[row, old_sink] for row, old_sink, _ in path[:-1]),
            )
            for row, old_sink, new_sink in path:
                flow[row, new_sink] += amount
                if old_sink >= 0:
                    flow[row, old_sink] -= amount
            capacity[sink] -= amount
            remaining -= amount
    return flow


def _find_augmenting_path(
    source: int,
    flow: np.ndarray,
    capacity: np.ndarray,
    costs: np.ndarray,
    potentials: np.ndarray,
) -> tuple[int, list[tuple[int, int, int]]]:
    """Find the nearest sink with residual capacity using Dijkstra's algorithm.

    Updates ``potentials`` in place. Returns the sink and the path from it back to ``source``,
    as (source, old sink, new sink) reassignments.
    """
    distance = costs[source] + potentials
    visited = np.zeros(len(capacity), bool)
    via_source = np.full(len(capacity), source)
    predecessor = np.full(len(capacity), -1)
    while not capacity[nearest := np.where(visited, np.inf, distance).argmin()]:
        visited[nearest] = True
        suppliers = np.flatnonzero(flow[:, nearest])
        reroute_costs = costs[suppliers] - costs[suppliers, nearest, None]
        new_distance = (
            distance[nearest]
            + reroute_costs.min(axis=0)
            + potentials
            - potentials[nearest]
        )
        improved = (new_distance < distance) & ~visited
        distance[improved], predecessor[improved] = new_distance[improved], nearest
        via_source[improved] = suppliers[reroute_costs.argmin(axis=0)[improved]]
    potentials[visited] += distance[nearest] - distance[visited]
    path, sink = [], nearest
    while sink >= 0:
        path.append((via_source[sink], predecessor[sink], sink))
        sink = predecessor[sink]
    return nearest, path
