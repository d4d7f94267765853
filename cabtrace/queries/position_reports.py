"""Reports over the ping store and the serving table."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from cabtrace.plans import availability, coverage, dashboards, linking, tracks
from cabtrace.queries.folder import DataFolder

CHART_WEEK_START = date(2025, 6, 2)
MAP_TIME = datetime(2025, 6, 6, 22, 5, tzinfo=UTC)
MAP_VIEWPORT = dashboards.Viewport(west=-44.10, south=40.60, east=-43.95, north=40.72)


def assign_pings_to_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each ping to its containing zone and borough."""
    data = DataFolder(spark, data_dir)
    return tracks.assign_zones(data.pings, data.zones)


def rebuild_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group anonymous pings into rides, so that each fare is counted once."""
    return tracks.rebuild_tracks(DataFolder(spark, data_dir).pings)


def zone_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often taxis cross from one zone into another."""
    data = DataFolder(spark, data_dir)
    return tracks.zone_transitions(data.pings, data.zones)


def speed_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate taxi speed by grid cell and hour of day, counting implausible speeds separately."""
    return tracks.speed_grid(DataFolder(spark, data_dir).pings)


def approx_cells_covered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct grid cells the fleet covers per hour, weekday and week, from stored sketches."""
    data = DataFolder(spark, data_dir)
    return coverage.estimate_cells_covered(
        coverage.write_hourly_coverage(data.pings, data.output("sketches"))
    )


def hotspot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge adjacent high-traffic cells into regions for each hour of the day."""
    return coverage.hotspot_regions(DataFolder(spark, data_dir).pings)


def approx_hot_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the locations and hours with a disproportionate share of all served positions."""
    return coverage.find_hotspots(DataFolder(spark, data_dir).positions)


def fleet_timeseries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active taxis per minute over a week, with smoothing and a day-over-day comparison."""
    return dashboards.fleet_timeseries(
        DataFolder(spark, data_dir).positions, CHART_WEEK_START
    )


def live_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute taxi density and mean fare per cell of the map viewport over the last five minutes."""
    data = DataFolder(spark, data_dir)
    return dashboards.live_heatmap(data.positions, MAP_VIEWPORT, MAP_TIME)


def heatmap_tile_pyramid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily position counts for web map tiles at seven zoom levels."""
    data = DataFolder(spark, data_dir)
    return dashboards.write_tile_pyramid(data.positions, data.output("tiles"))


def zone_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten busiest zones in each 15-minute window, with each zone's change in rank."""
    data = DataFolder(spark, data_dir)
    return dashboards.zone_leaderboard(data.positions, data.zones)


def fare_bands_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the distribution of fare bands per hour, with tip metrics for each band."""
    return dashboards.fare_bands_by_hour(DataFolder(spark, data_dir).positions)


def nearest_taxis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the three taxis nearest to each zone's centre at five-minute intervals."""
    data = DataFolder(spark, data_dir)
    return availability.nearest_taxis(data.positions, data.zones)


def taxi_crowding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of the fleet within fifty metres of another taxi, per minute."""
    return availability.taxi_crowding(DataFolder(spark, data_dir).positions)


def link_positions_into_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each served position to a ride based on its motion."""
    return linking.link_positions(DataFolder(spark, data_dir).positions)


def summarise_linked_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each ride in the serving table: endpoints, missing seconds and profit counted once."""
    return linking.summarise_rides(link_positions_into_rides(spark, data_dir))
