"""The junction graph: located vertices, exact k-nearest neighbours and edges.

Vertices are junctions with a mean location and a closure risk.  Each junction
links to its k nearest other junctions by ellipsoidal distance; the picks are
merged into one undirected, weighted edge per pair.

The neighbour search never forms all pairs; see :mod:`roadsense.operators.nearest`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from roadsense.functions.geo import ellipsoid_km
from roadsense.operators.components import connected
from roadsense.operators.iterate import RoundStore
from roadsense.operators.nearest import index_sites, nearest_sites

LABEL = "requires_road_closure"
# An edge weighs 0.7 x distance (km) + 0.3 x closure risk of the picked junction.
DISTANCE_WEIGHT = 0.7
RISK_WEIGHT = 0.3
# Leaves of the site index that an approximate neighbour search looks through.
APPROXIMATE_LEAVES = 6


def junction_vertices(deduped: DataFrame) -> DataFrame:
    """Mean location, closure risk (0-1) and row count per located junction."""
    located = deduped.where(F.col("junction").isNotNull() & F.col("latitude").isNotNull()
                            & F.col("longitude").isNotNull() & F.col(LABEL).isNotNull())
    return located.groupBy("junction").agg(
        F.avg("latitude").alias("latitude"),
        F.avg("longitude").alias("longitude"),
        F.avg(F.col(LABEL).cast("int")).alias("risk"),
        F.count(F.lit(1)).cast("long").alias("incidents"))


def _checkpoint(df: DataFrame) -> DataFrame:
    """Materialise in the shared checkpoint folder and cut the lineage."""
    return df.checkpoint(eager=True)


def nearest_junctions(vertices: DataFrame, k: int = 10, exact: bool = True) -> DataFrame:
    """The ``k`` nearest other junctions of every vertex.

    Output: junction, neighbor, rank (1..k), distance_km.  Equal distances
    rank by neighbour name.  With ``exact=False`` only the areas likeliest to hold
    neighbours are looked through, which may miss a few.
    """
    pts = _checkpoint(vertices.select("junction", "latitude", "longitude"))
    parts = index_sites(pts.withColumnRenamed("junction", "site"), k)
    near = nearest_sites(F.col("latitude"), F.col("longitude"), F.col("junction"), parts, k,
                         None if exact else APPROXIMATE_LEAVES)
    return (pts.select("junction", F.posexplode(near).alias("i", "near"))
            .select("junction", F.col("near.site").alias("neighbor"), (F.col("i") + 1).alias("rank"), "near.distance_km"))


def junction_sites(incidents: DataFrame) -> DataFrame:
    """site, latitude and longitude: the mean place of each junction's rows with a usable fix, labels or not."""
    name = F.trim("junction")
    return (incidents.where(usable_fix() & (name != "")).groupBy(name.alias("site"))
            .agg(F.avg("latitude").alias("latitude"), F.avg("longitude").alias("longitude")))


def usable_fix() -> Column:
    """Whether a row's coordinates are a place on earth other than the bad fix 0.0, 0.0."""
    lat, lon = F.col("latitude"), F.col("longitude")
    return F.coalesce(lat.between(-90, 90) & lon.between(-180, 180) & ~((lat == 0) & (lon == 0)), F.lit(False))


def fill_junctions(incidents: DataFrame) -> DataFrame:
    """The incidents with missing junctions filled in by the nearest known one.

    Names are compared without spaces around them, and a blank one is missing.  Two columns are added:
    ``junction_missing`` and ``junction_km``, the distance to the junction filled in.  Without a usable fix
    or any known junction, both stay null.
    """
    parts = index_sites(junction_sites(incidents), 1)
    missing = F.coalesce(F.trim("junction") == "", F.lit(True))
    asked = missing & usable_fix()
    near = nearest_sites(F.when(asked, F.col("latitude")), F.when(asked, F.col("longitude")), F.lit(None).cast("string"), parts, 1)
    rows = incidents.withColumns({"junction_missing": missing, "junction_km": F.get(near, F.lit(0))})
    return rows.withColumns({"junction": F.when(F.col("junction_missing"), F.col("junction_km.site")).otherwise(F.col("junction")),
                             "junction_km": F.col("junction_km.distance_km")})


def pick_weights(knn: DataFrame, vertices: DataFrame) -> DataFrame:
    """Directed picks with weight ``0.7 d + 0.3 risk(picked junction)``."""
    risk = vertices.select(F.col("junction").alias("neighbor"), "risk")
    # The picks look small before neighbours are found, so they would be broadcast.
    return (knn.join(risk.hint("merge"), "neighbor")
            .select("junction", "neighbor", "distance_km", "risk",
                    (F.lit(DISTANCE_WEIGHT) * F.col("distance_km") + F.lit(RISK_WEIGHT) * F.col("risk"))
                    .alias("weight")))


def undirected_edges(picks: DataFrame) -> DataFrame:
    """One edge per unordered pair picked by either end; ``src`` is the smaller name.

    A pair picked both ways keeps the pick made by the larger name (whose
    target, the smaller name, supplies the risk).
    """
    a, b = F.col("junction"), F.col("neighbor")
    keyed = picks.select(F.least(a, b).alias("src"), F.greatest(a, b).alias("dst"),
                         a.alias("picker"), "distance_km", "risk", "weight")
    chosen = keyed.groupBy("src", "dst").agg(
        F.max_by(F.struct("distance_km", "risk", "weight"), F.col("picker")).alias("e"))
    return chosen.select("src", "dst", F.col("e.distance_km").alias("distance"),
                         F.col("e.risk").alias("risk"), F.col("e.weight").alias("weight"))


def build_graph(deduped: DataFrame, k: int = 10) -> tuple[DataFrame, DataFrame]:
    """Vertices and undirected edges of the junction graph."""
    vertices = _checkpoint(junction_vertices(deduped))
    knn = nearest_junctions(vertices, k)
    edges = _checkpoint(undirected_edges(pick_weights(knn, vertices)))
    return vertices, edges


def both_directions(edges: DataFrame) -> DataFrame:
    """Each undirected edge as two directed arcs (src -> dst, dst -> src)."""
    cols = ["distance", "risk", "weight"]
    fwd = edges.select("src", "dst", *cols)
    back = edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"), *cols)
    return fwd.unionByName(back)


def graph_summary(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    return vertices.agg(F.count(F.lit(1)).cast("long").alias("nodes")).select(
        "nodes", edges.agg(F.count(F.lit(1)).cast("long")).scalar().alias("edges"))


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Component of every vertex: the smallest junction name reachable from it.

    Junctions without an edge are components of their own.
    """
    linked = connected(edges.select(F.col("src").alias("a"), F.col("dst").alias("b")), RoundStore(vertices.sparkSession, "components"))
    labels = vertices.select("junction").join(linked.toDF("junction", "root").hint("merge"), "junction", "left").select(
        "junction", F.coalesce("root", "junction").alias("label"))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).cast("long").alias("component_size"))
    return labels.join(sizes.hint("merge"), "label").select("junction", F.col("label").alias("component"), "component_size")


def neighbor_risk(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Each vertex's risk against the mean risk of the junctions it shares an edge with."""
    arcs = both_directions(edges).select(F.col("src").alias("junction"), F.col("dst").alias("other"))
    risks = vertices.select(F.col("junction").alias("other"), F.col("risk").alias("other_risk"))
    per = (arcs.join(risks, "other").groupBy("junction")
           .agg(F.count(F.lit(1)).cast("int").alias("degree"), F.avg("other_risk").alias("neighbor_risk")))
    return (vertices.select("junction", "risk").join(per, "junction", "left")
            .select("junction", "risk", F.coalesce("degree", F.lit(0)).cast("int").alias("degree"),
                    "neighbor_risk", (F.col("risk") - F.col("neighbor_risk")).alias("risk_gap")))


def pair_distances(requests: DataFrame, vertices: DataFrame, a: str, b: str) -> DataFrame:
    """Ellipsoidal km between the vertices named in columns ``a`` and ``b``; null if unknown."""
    va = vertices.select(F.col("junction").alias(a), F.col("latitude").alias("_la"), F.col("longitude").alias("_oa"))
    vb = vertices.select(F.col("junction").alias(b), F.col("latitude").alias("_lb"), F.col("longitude").alias("_ob"))
    joined = requests.join(va, a, "left").join(vb, b, "left")
    return joined.withColumn("distance_km", ellipsoid_km("_la", "_oa", "_lb", "_ob")).drop("_la", "_oa", "_lb", "_ob")
