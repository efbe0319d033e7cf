"""Questions about where sales lie: comparable sales nearby, price maps, and areas where sales crowd."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.parsing import lenient_double, lenient_int
from starmart.operators.components import connected
from starmart.operators.quantiles import exact_median
from starmart.plans.market import PLAUSIBLE_HIGH, PLAUSIBLE_LOW
from starmart.schemas import DISPOSITION_KEY, RESIDENTIAL_TYPES
from starmart.session import stored_once

EARTH_RADIUS = 6_371_000.0  # metres
MERCATOR_LIMIT = 85.0511  # degrees of latitude where web maps end
#: Sales that one task compares with the others of a cell; a cell with more is split.
SALES_AT_ONCE = 50_000
FEW_SALES = 1_000  # so many are looked through as they are
_AXES = ("x", "y", "z")


def positions(lines: DataFrame) -> DataFrame:
    """Where each disposition lies: the mean of the different positions on its lines. Half positions are ignored."""
    typed = lines.select(
        "id_mutation",
        lenient_int(F.col("numero_disposition")).alias("numero_disposition"),
        lenient_double(F.col("longitude")).alias("longitude"),
        lenient_double(F.col("latitude")).alias("latitude"),
    )
    known = typed.where("longitude IS NOT NULL AND latitude IS NOT NULL").distinct()
    return known.groupBy(*DISPOSITION_KEY).agg(F.avg("longitude").alias("longitude"), F.avg("latitude").alias("latitude"))


def located_sales(cleaned: DataFrame, lines: DataFrame) -> DataFrame:
    """Dated house and flat sales at a plausible price, with their position. Sales without a position are left out."""
    plausible = F.col("prix_m2").between(PLAUSIBLE_LOW, PLAUSIBLE_HIGH)
    sales = cleaned.where(F.col("type_local").isin(*RESIDENTIAL_TYPES) & F.col("date_mutation").isNotNull() & plausible)
    sales = sales.select(*DISPOSITION_KEY, "type_local", "date_mutation", "prix_m2", "code_commune")
    at = positions(lines).withColumnsRenamed({c: f"at_{c}" for c in DISPOSITION_KEY})
    same = [F.col(c).eqNullSafe(F.col(f"at_{c}")) for c in DISPOSITION_KEY]
    return sales.join(at, same).drop(*[f"at_{c}" for c in DISPOSITION_KEY])


def in_space() -> dict[str, Column]:
    """A position as a point in space, in metres from the centre of the earth."""
    lon, lat = F.radians("longitude"), F.radians("latitude")
    space = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    return {a: EARTH_RADIUS * v for a, v in space.items()}


def straight(metres: float) -> float:
    """Length of the straight line between two points that are ``metres`` apart on the ground."""
    return 2 * EARTH_RADIUS * math.sin(min(metres / EARTH_RADIUS, math.pi) / 2)


def _comparables(sales: pa.Table, days: int, metres: float) -> pa.Table:
    """The sales of a cell that ask, with the number and median price of their comparables among all ``sales`` given.

    Asking sales are halved by place until they lie close together, so that each is compared with little more than its
    surroundings. Sales are in order of day, so those of the time before a sale are neighbours.
    """
    sales = sales.sort_by("day")
    at = np.stack([sales[a].to_numpy() for a in _AXES])
    day, price = sales["day"].to_numpy(), sales["prix_m2"].to_numpy().astype(np.int32)  # plausible prices are small
    mutation = sales["id_mutation"].combine_chunks().dictionary_encode().indices.fill_null(-1).to_numpy()
    known = np.flatnonzero(mutation >= 0)
    asking = np.flatnonzero(sales["asks"].to_numpy())
    counts, medians = np.zeros(len(sales), np.int64), np.full(len(sales), np.nan)
    blocks = [(np.intersect1d(asking, known, assume_unique=True), known)]
    while blocks:
        own, near = blocks.pop()
        low, high = np.fmin.reduce(at[:, own], 1, initial=np.inf), np.fmax.reduce(at[:, own], 1, initial=-np.inf)
        for axis in range(3):
            near = near[(at[axis, near] >= low[axis] - metres) & (at[axis, near] <= high[axis] + metres)]
        widest = np.argmax(high - low)
        if len(near) > FEW_SALES and high[widest] - low[widest] > metres / 2:
            lower = at[widest, own] <= (low[widest] + high[widest]) / 2
            blocks += [(own[lower], near), (own[~lower], near)]
            continue
        (x, y, z), prices, mutations = at[:, near], price[near], mutation[near]
        first, end = np.searchsorted(day[near], day[own] - days), np.searchsorted(day[near], day[own])
        for k, i, j in zip(own.tolist(), first.tolist(), end.tolist(), strict=True):
            if i < j:
                away = (x[i:j] - at[0, k]) ** 2 + (y[i:j] - at[1, k]) ** 2 + (z[i:j] - at[2, k]) ** 2
                found = prices[i:j][(away <= straight(metres) ** 2) & (mutations[i:j] != mutation[k])]
                if len(found):
                    found.sort()
                    counts[k], medians[k] = len(found), (int(found[(len(found) - 1) // 2]) + int(found[len(found) // 2])) / 2
    out = sales.select([*DISPOSITION_KEY, "prix_m2"]).take(asking)
    none = counts[asking] == 0
    return out.append_column("comparables", pa.array(counts[asking])).append_column("comparable_eur_m2", pa.array(medians[asking], mask=none))


def comparable_sales(cleaned: DataFrame, lines: DataFrame, days: int = 365, metres: float = 500.0) -> DataFrame:
    """Per house or flat sale, the median price per m² of similar sales nearby before it.

    Comparables have the same type, belong to other mutations, were sold 1 to ``days`` days earlier and
    lie within ``metres``. Positions are points in space: two lie near if the straight line between
    them is short, which needs no care at the poles or the date line. Each sale asks in one cell of
    space and time, and goes to the few others from which it can be seen. Medians are taken where the sales of a cell
    meet, so no pair of sales is ever a row. The sales that ask in a crowded cell are split over tasks.
    """
    side, span = 8 * metres, 2 * days
    columns = (*DISPOSITION_KEY, "type_local", "prix_m2", F.unix_date("date_mutation").alias("day"), "longitude", "latitude")
    own = {a: F.floor(F.col(a) / side) for a in _AXES} | {"day": F.floor(F.col("day") / span)}
    sales = located_sales(cleaned, lines).select(*columns).withColumns(in_space()).drop("longitude", "latitude")
    # Cells go by a hash. Two with the same one would only be looked through together.
    sales, _ = stored_once(sales.withColumn("own_cell", F.xxhash64(*own.values())), "located-sales")
    crowded = sales.groupBy("type_local", F.col("own_cell").alias("cell")).agg(F.ceil(F.count(F.lit(1)) / SALES_AT_ONCE).cast("int").alias("shares"))
    seen = sales.withColumn("cell_day", F.explode(F.sequence(own["day"], F.floor((F.col("day") + days) / span))))
    for a in _AXES:
        seen = seen.withColumn(f"cell_{a}", F.explode(F.sequence(F.floor((F.col(a) - metres) / side), F.floor((F.col(a) + metres) / side))))
    seen = seen.withColumn("cell", F.xxhash64(*[f"cell_{a}" for a in _AXES], "cell_day"))
    # Only cells with more than SALES_AT_ONCE sales are listed, which are few.
    seen = seen.join(F.broadcast(crowded.where("shares > 1")), ["type_local", "cell"], "left").withColumn("shares", F.coalesce("shares", F.lit(1)))
    seen = seen.withColumn("share", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)))
    asks = (F.col("cell") == F.col("own_cell")) & (F.col("share") == F.pmod(F.xxhash64(*DISPOSITION_KEY), "shares"))
    seen = seen.select("type_local", "cell", "share", *DISPOSITION_KEY, "prix_m2", "day", *_AXES, asks.alias("asks"))
    schema = "id_mutation string, numero_disposition int, prix_m2 bigint, comparables bigint, comparable_eur_m2 double"

    def answer(sales: pa.Table) -> pa.Table:
        return _comparables(sales, days, metres)

    return seen.groupBy("type_local", "cell", "share").applyInArrow(answer, schema)


def price_map_tiles(cleaned: DataFrame, lines: DataFrame, zooms: range = range(6, 15)) -> DataFrame:
    """Sales and median price per m² of each tile of a web map, for every zoom level. Empty tiles have no row."""
    on_map = F.col("longitude").between(-180, 180) & (F.col("longitude") < 180) & (F.abs("latitude") <= MERCATOR_LIMIT)
    lat = F.radians("latitude")
    tiles = F.pow(F.lit(2.0), "zoom")
    sales = located_sales(cleaned, lines).where(on_map).withColumn("zoom", F.explode(F.array(*map(F.lit, zooms))))
    sales = sales.withColumns(
        {
            "tile_x": F.floor(tiles * (F.col("longitude") + 180) / 360).cast("int"),
            "tile_y": F.floor(tiles * (1 - F.ln(F.tan(lat) + 1 / F.cos(lat)) / math.pi) / 2).cast("int"),
        }
    )
    return exact_median(sales, ["zoom", "tile_x", "tile_y"], "prix_m2", "median_eur_m2", count_name="sales")


def _neighbours(cells: DataFrame, side: float, reach: float) -> DataFrame:
    """Pairs of occupied cells, ``cell`` and ``near_cell``, that may hold points within ``reach``; each cell is its own neighbour."""
    steps = range(-math.ceil(reach / side), math.ceil(reach / side) + 1)
    around = cells.select("cell")
    for a in _AXES:
        around = around.withColumn(f"d{a}", F.explode(F.array(*map(F.lit, steps))))
    moved = F.struct(*[(F.col(f"cell.{a}") + F.col(f"d{a}")).alias(a) for a in _AXES])
    middle = sum(((F.col(f"near_cell.{a}") + 0.5) * side) ** 2 for a in _AXES)
    around = around.select("cell", moved.alias("near_cell"))
    # Points lie on the surface, so cells wholly below or above it are empty.
    around = around.where(F.abs(F.sqrt(middle) - EARTH_RADIUS) <= side)
    return around.join(cells.select(F.col("cell").alias("near_cell")), "near_cell").select("cell", "near_cell")


def _linked_cells(dense: DataFrame, pairs: DataFrame, reach: float, beside: Callable[[DataFrame, DataFrame, DataFrame], DataFrame]) -> DataFrame:
    """``cell`` and ``root``: the smallest cell that each is linked with through dense spots within ``reach``.

    The outermost spots of two cells mostly show that they are linked. Spots are compared one by one only
    between cells that no chain of such links joins, so crowded places stay cheap.
    """
    point = F.struct(*_AXES)
    outermost = F.array(*[f(point, a) for a in _AXES for f in (F.min_by, F.max_by)]).alias("ends")
    cells = dense.groupBy("cell").agg(outermost)
    beyond = cells.select(F.col("cell").alias("near_cell"), F.col("ends").alias("near_ends"))
    within = F.exists("ends", lambda p: F.exists("near_ends", lambda q: sum((p[a] - q[a]) ** 2 for a in _AXES) <= reach**2))
    known, _ = stored_once(pairs.join(cells, "cell").join(beyond, "near_cell").select("cell", "near_cell", within.alias("linked")), "cell-pairs")
    roots = connected(known.where("linked").select(F.col("cell").alias("a"), F.col("near_cell").alias("b")))
    one, other = roots.select(F.col("node").alias("cell"), F.col("root").alias("a")), roots.select(F.col("node").alias("near_cell"), F.col("root").alias("b"))
    open_pairs = known.where("NOT linked").join(one, "cell", "left").join(other, "near_cell", "left")
    open_pairs = open_pairs.select("cell", "near_cell", F.coalesce("a", "cell").alias("a"), F.coalesce("b", "near_cell").alias("b")).where("a <> b")
    merged = connected(beside(dense.drop("spot"), dense.drop("spot"), open_pairs).select("a", "b"))
    every = cells.select("cell").join(one, "cell", "left").select("cell", F.coalesce("a", "cell").alias("node"))
    return every.join(merged, "node", "left").select("cell", F.coalesce("root", "node").alias("root"))


def sale_hotspots(cleaned: DataFrame, lines: DataFrame, radius: float = 300.0, min_sales: int = 10) -> DataFrame:
    """Areas where house and flat sales lie close together, whatever the commune, with size and median price per m².

    A sale is dense if ``min_sales`` sales, itself included, lie within ``radius``; dense sales within ``radius`` of each
    other share an area. Sales at one position count as one spot with a weight. Spots fall into cells
    so small that any two in a cell are near: the dense spots of a cell share an area, and a cell with enough sales
    is dense as a whole. Only spots of emptier cells are counted around; areas are chains of linked cells.
    """
    line = straight(radius)
    side = line / math.sqrt(3) * (1 - 1e-9)
    columns = (*DISPOSITION_KEY, "longitude", "latitude", "prix_m2", "code_commune")
    sales, _ = stored_once(located_sales(cleaned, lines).select(*columns), "located-sales")
    spot = F.struct("longitude", "latitude")
    spots = sales.groupBy("longitude", "latitude").agg(F.count(F.lit(1)).alias("n")).withColumns(in_space())
    spots = spots.select(spot.alias("spot"), "n", *_AXES, F.struct(*[F.floor(F.col(a) / side).alias(a) for a in _AXES]).alias("cell"))
    cells = spots.groupBy("cell").agg(F.sum("n").alias("sales"))
    spots, _ = stored_once(spots.join(cells, "cell"), "spots")
    pairs, _ = stored_once(_neighbours(spots.select("cell").distinct(), side, line), "neighbours")
    near = sum((F.col(a) - F.col(f"near_{a}")) ** 2 for a in _AXES) <= line**2

    def beside(left: DataFrame, right: DataFrame, cell_pairs: DataFrame) -> DataFrame:
        """Spots of ``left`` with those of ``right`` within reach."""
        return left.join(cell_pairs, "cell").join(right.withColumnsRenamed({c: f"near_{c}" for c in right.columns}), "near_cell").where(near)

    full = F.col("sales") >= min_sales
    around = beside(spots.where(~full).select("spot", "cell", *_AXES), spots.select("n", "cell", *_AXES), pairs)
    counted = around.groupBy("spot").agg(F.sum("near_n").alias("around")).where(F.col("around") >= min_sales).select("spot")
    dense = spots.where(full).select("spot", "cell", *_AXES).unionAll(spots.where(~full).join(counted, "spot").select("spot", "cell", *_AXES))
    dense, _ = stored_once(dense, "dense-spots")
    linked = _linked_cells(dense, pairs.where("cell < near_cell"), line, beside)
    areas = dense.select("spot", "cell").join(linked, "cell").select("spot", F.col("root").alias("area"))
    member = sales.withColumn("spot", spot).join(areas, "spot")
    first = F.min(F.struct("id_mutation", F.col("numero_disposition").isNull().alias("unnumbered"), "numero_disposition")).alias("first")
    sizes = member.groupBy("area").agg(first, F.count(F.lit(1)).alias("sales"), F.count_distinct("code_commune").alias("communes"))
    medians = exact_median(member, ["area"], "prix_m2", "median_eur_m2").select("area", "median_eur_m2")
    named = [F.col("first.id_mutation").alias("first_mutation"), F.col("first.numero_disposition").alias("first_disposition")]
    return sizes.join(medians, "area").select(*named, "sales", "communes", "median_eur_m2")
