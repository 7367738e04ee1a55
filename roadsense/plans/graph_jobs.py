"""Junction graph jobs: vertices, neighbours, edges, components and routing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from roadsense.operators import graph, routing, stations
from roadsense.operators.cleaning import dedup_rows, prepare_incidents
from roadsense.operators.precedents import nearest_precedents
from roadsense.session import fresh_dir
from roadsense.sources.graph_store import load_graph, save_graph
from roadsense.sources.tables import read_event_requests, read_incident_log, read_route_requests

BUSIEST_JUNCTION = "Clocktower Circle"


def _deduped(spark, data_dir):
    return dedup_rows(read_incident_log(spark, data_dir), ["junction", "latitude", "longitude", "requires_road_closure"])


def _graph(spark, data_dir, k: int = 10):
    return graph.build_graph(_deduped(spark, data_dir), k)


def junction_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.junction_vertices(_deduped(spark, data_dir))


def nearest_junctions(spark, data_dir, k: int = 10):
    vertices = graph.junction_vertices(_deduped(spark, data_dir))
    return graph.nearest_junctions(vertices, k)


def approx_nearest_junctions(spark, data_dir, k: int = 10):
    vertices = graph.junction_vertices(_deduped(spark, data_dir))
    return graph.nearest_junctions(vertices, k, exact=False).drop("rank")


def fill_missing_junctions(spark, data_dir, out_dir: str | None = None):
    """Write the processed incidents with missing junctions filled in; return what was filled in."""
    path = out_dir or fresh_dir(spark, "filled_incidents")
    graph.fill_junctions(prepare_incidents(read_incident_log(spark, data_dir))).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path).where("junction_missing").select(
        "incident_id", "reported_at", F.col("junction").alias("nearest_junction"), F.col("junction_km").alias("distance_km"))


def place_response_stations(spark, data_dir, k: int = 10):
    """Junctions at which crews should wait, and which of them serves each junction."""
    return stations.place_stations(dedup_rows(read_incident_log(spark, data_dir), ["junction", "latitude", "longitude"]), k)


def find_event_precedents(spark, data_dir, k: int = 5):
    """What happened at the nearest earlier incidents of each planned event's cause."""
    return nearest_precedents(read_event_requests(spark, data_dir), read_incident_log(spark, data_dir), k)


def build_junction_graph(spark, data_dir, out_dir: str | None = None, k: int = 10):
    """Build the graph, write vertex and edge tables, and return the edges as stored."""
    vertices, edges = _graph(spark, data_dir, k)
    path = out_dir or fresh_dir(spark, "junction_graph")
    save_graph(vertices, edges, path)
    return load_graph(spark, path)[1]


def junction_graph_summary(spark, data_dir):
    vertices, edges = _graph(spark, data_dir)
    return graph.graph_summary(vertices, edges)


def junction_graph_components(spark, data_dir):
    vertices, edges = _graph(spark, data_dir)
    return graph.connected_components(vertices, edges)


def route_costs_from_junction(spark, data_dir, source: str = BUSIEST_JUNCTION):
    vertices, edges = _graph(spark, data_dir)
    return routing.costs_from(edges, vertices, source)


def junction_neighbor_risk(spark, data_dir):
    vertices, edges = _graph(spark, data_dir)
    return graph.neighbor_risk(vertices, edges)


def route_request_distances(spark, data_dir):
    vertices = graph.junction_vertices(_deduped(spark, data_dir))
    req = read_route_requests(spark, data_dir)
    return graph.pair_distances(req, vertices, "blocked_junction", "destination").select("request_id", "distance_km")


def plan_diversions(spark, data_dir, out_dir: str | None = None):
    """Diversion plan per route request, written as Parquet and returned as stored."""
    vertices, edges = _graph(spark, data_dir)
    plans = routing.diversion_plans(edges, vertices, read_route_requests(spark, data_dir))
    path = out_dir or fresh_dir(spark, "diversion_plans")
    plans.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def diversion_load(spark, data_dir):
    """How many requested routes pass through each junction, and how often it closes itself."""
    vertices, edges = _graph(spark, data_dir)
    return routing.diversion_load(edges, vertices, read_route_requests(spark, data_dir))


def dashboard_route_summary(spark, data_dir):
    vertices, edges = _graph(spark, data_dir)
    return routing.dashboard_routes(edges, vertices, read_route_requests(spark, data_dir))


def route_request_feasibility(spark, data_dir):
    """Whether a path can exist for each route request: both ends are junctions of one component."""
    parts = junction_graph_components(spark, data_dir)
    return routing.request_feasibility(read_route_requests(spark, data_dir), parts)
