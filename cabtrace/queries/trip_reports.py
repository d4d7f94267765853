"""Reports over trip records."""

from pyspark.sql import DataFrame, SparkSession

from cabtrace.plans import (
    capacity,
    demand_grid,
    districts,
    empty_moves,
    flows,
    network,
    revenue,
)
from cabtrace.queries.folder import DataFolder


def enrich_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich archived trips with zone names, weekday, duration and profit."""
    data = DataFolder(spark, data_dir)
    return flows.enrich_trips(data.history, data.zones)


def zone_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trip count, typical duration and profit for each origin-destination zone pair."""
    data = DataFolder(spark, data_dir)
    return flows.flow_matrix(data.history, data.zones)


def hourly_zone_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's net flow of taxis by day and hour."""
    data = DataFolder(spark, data_dir)
    return flows.net_flow(data.history, data.zones)


def zone_through_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time taxis spend in each zone, including through traffic."""
    data = DataFolder(spark, data_dir)
    return flows.through_traffic(data.trips, data.zones)


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up trips, fares, tips and profit by month, borough and zone, with subtotals."""
    data = DataFolder(spark, data_dir)
    return revenue.revenue_rollup(data.history, data.zones)


def vendor_profit_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly profit per vendor, prorating each trip across the hours it spans."""
    return revenue.revenue_by_hour_driven(DataFolder(spark, data_dir).history)


def top_zones_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five pickup zones by hourly earnings for each weekday and hour."""
    data = DataFolder(spark, data_dir)
    return revenue.best_zones_by_hour(data.history, data.zones)


def approx_fare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median and upper fare quantiles for each pickup zone."""
    return revenue.fare_quantiles(DataFolder(spark, data_dir).history)


def peak_concurrent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent trips in each clock hour."""
    return capacity.peak_trips_in_progress(DataFolder(spark, data_dir).history)


def ping_volume_by_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages that the full archive would produce for each minute of the week."""
    data = DataFolder(spark, data_dir)
    return capacity.ping_volume_by_minute(data.history, data.zones)


def poolable_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips that could be pooled with another on the same route within five minutes."""
    data = DataFolder(spark, data_dir)
    return capacity.poolable_trips(data.history, data.zones)


def minimum_fleet_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum daily fleet size, for a shared fleet and for separate vendor fleets."""
    data = DataFolder(spark, data_dir)
    return capacity.minimum_fleet_size(data.history, data.zones)


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's PageRank in the trip flow graph."""
    data = DataFolder(spark, data_dir)
    return network.zone_pagerank(data.history, data.zones)


def zone_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all-pairs shortest travel times between zones over observed routes."""
    data = DataFolder(spark, data_dir)
    return network.shortest_travel_times(data.history, data.zones)


def zone_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster zones into service districts that maximize intra-district trips."""
    data = DataFolder(spark, data_dir)
    return districts.zone_communities(data.history, data.zones)


def plan_fleet_rebalancing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the shortest moves of empty taxis from surplus zones to deficit zones for each hour."""
    data = DataFolder(spark, data_dir)
    return empty_moves.plan_empty_moves(data.history, data.zones)


def zone_demand_on_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate archived pickups and drop-offs from zones to heatmap cells, weighted by area."""
    data = DataFolder(spark, data_dir)
    return demand_grid.demand_on_grid(data.history, data.zones)
