"""Which box a terminal without a patch could be connected to, and which one it gets if all want one.

The nearest box is searched in a grid over space. Positions are points on a sphere and cells are cubes, so
neither poles nor the date line need care. Positions waiting for a box are grouped by small cells; from large
cubes down to small ones, each group keeps those cubes that can hold the nearest box of any of its positions.
At the end a position is compared with the few boxes in the cubes left, and the result is exact.

Outlets are given out from short distances to long ones. Each step pairs the terminals and boxes still open up
to a reach that keeps the pairs few, and settles them in rounds: a terminal gets its first choice if the box has
an outlet for it even when all terminals that are nearer want one. After a step nobody open is within that reach
of a free outlet, so the next one can reach farther.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fibrelift.functions.columns import is_clean_coordinate
from fibrelift.operators.sinks import checkpointed
from fibrelift.sources.inventory import Inventory

EARTH_RADIUS = 6371000.0
#: A cube is halved so often at most (to 49 m), and by so many halvings in one step.
MOST_HALVINGS, STEP = 18, 3
#: Boxes that share a box's cube, averaged over all boxes, at the size where the search ends.
CELL_BOXES = 8
#: Pairs that one step of giving out outlets may form for each open terminal and box, on average.
STEP_PAIRS = 30

_AXES = ("x", "y", "z")


def free_outlets(inv: Inventory) -> DataFrame:
    """(id_nap, id_nap_salidas) of the outlets that a splitter feeds and no terminal uses."""
    used = inv["reservation_onu"].where("id_cross_port is not null").select("id_cross_port").distinct().withColumn("used", F.lit(True))
    patches = inv["cross_port"].select("id_cross_port", "id_splitter", "id_troncales_nap").join(used, "id_cross_port", "left")
    trunks = inv["troncales_nap"].where("id_nap_salidas is not null").select("id_troncales_nap", "id_nap_salidas")
    outlets = patches.join(trunks, "id_troncales_nap").groupBy("id_nap_salidas").agg(
        F.max(F.col("id_splitter").isNotNull()).alias("fed"), F.count("used").alias("uses")).where("fed and uses = 0")
    return inv["nap_salidas"].select("id_nap_salidas", "id_nap").join(outlets, "id_nap_salidas").select("id_nap", "id_nap_salidas")


def _located(df: DataFrame) -> DataFrame:
    """``df`` with ``lat`` and ``lon`` in degrees, NULL unless both are clean, not 0 and on the globe."""
    number = lambda c: F.when(is_clean_coordinate(c), F.trim(c).try_cast("double"))
    read = df.withColumn("lat", number("latitude")).withColumn("lon", number("longitude"))
    usable = (F.abs("lat") <= 90) & (F.col("lat") != 0) & (F.abs("lon") <= 180) & (F.col("lon") != 0)
    return read.withColumn("usable", F.coalesce(usable, F.lit(False)))


def _in_space(df: DataFrame) -> DataFrame:
    """Adds the point of the unit cube for ``lat`` and ``lon``, and its smallest cell on each axis."""
    lat, lon = F.radians("lat"), F.radians("lon")
    point = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    df = df.select("*", *[((value + 1) / 2).alias(a) for a, value in point.items()])
    cells = 1 << MOST_HALVINGS
    return df.select("*", *[F.least(F.floor(F.col(a) * cells), F.lit(cells - 1)).cast("long").alias(f"c{a}") for a in _AXES])


def _cell(level: int, prefix: str = "c") -> Column:
    """One number for the cube after ``level`` halvings."""
    parts = [F.shiftright(prefix + a, MOST_HALVINGS - level) for a in _AXES]
    return F.shiftleft(parts[0], 42) + F.shiftleft(parts[1], 21) + parts[2]


def _last_level(boxes: DataFrame) -> int:
    """After how many halvings a box shares its cube with few others; one pass over the boxes."""
    levels = F.explode(F.array(*[F.struct(F.lit(n).alias("level"), _cell(n).alias("cell")) for n in range(0, MOST_HALVINGS + 1, STEP)])).alias("c")
    sizes = boxes.select(levels).groupBy("c.level", "c.cell").agg(F.count(F.lit(1)).cast("double").alias("n"))
    shared = sizes.groupBy("level").agg((F.sum(F.col("n") * F.col("n")) / F.sum("n")).alias("shared"))
    found = shared.where(F.col("shared") <= CELL_BOXES).agg(F.min("level")).first()[0]
    return MOST_HALVINGS if found is None else found


def _near_cells(groups: DataFrame, boxes: DataFrame, last: int) -> DataFrame:
    """(group, cell): for each cube with positions, the cubes that can hold the nearest box of any of them."""
    size = 2.0 ** -last
    near = groups.withColumn("cell", F.lit(0).cast("long"))
    total = lambda parts: reduce(lambda a, b: a + b, parts)
    for level in range(STEP, last + 1, STEP):
        cells = boxes.groupBy(_cell(level - STEP).alias("cell"), _cell(level).alias("inner")).agg(
            F.min(F.struct(*_AXES)).alias("box"), *[F.first(F.shiftright("c" + a, MOST_HALVINGS - level)).alias("i" + a) for a in _AXES])
        side, pairs = 2.0 ** -level, near.join(cells, "cell")
        low = {a: F.col("g" + a) * F.lit(size) for a in _AXES}
        gap = lambda a: F.greatest(F.lit(0.0), F.col("i" + a) * F.lit(side) - low[a] - size, low[a] - (F.col("i" + a) + 1) * F.lit(side))
        reach = lambda a: F.greatest(F.abs(F.col("box")[a] - low[a]), F.abs(F.col("box")[a] - low[a] - size))
        pairs = pairs.select("group", *["g" + a for a in _AXES], F.col("inner").alias("cell"),
                             total(gap(a) * gap(a) for a in _AXES).alias("least"), total(reach(a) * reach(a) for a in _AXES).alias("most"))
        # Some box is within the smallest "most", so cubes farther away than that are out.
        bound = F.min("most").over(Window.partitionBy("group"))
        near = pairs.withColumn("bound", bound).where(F.col("least") <= F.col("bound") * (1 + 1e-9) + 1e-18).drop("bound", "least", "most")
    return near.select("group", "cell")


def _distance(lat: str, lon: str, lat2: str, lon2: str) -> Column:
    """Metres along a great circle."""
    half = lambda a, b: F.pow(F.sin((F.radians(b) - F.radians(a)) / 2), F.lit(2.0))
    inner = half(lat, lat2) + F.cos(F.radians(lat)) * F.cos(F.radians(lat2)) * half(lon, lon2)
    return F.lit(2 * EARTH_RADIUS) * F.asin(F.sqrt(F.least(inner, F.lit(1.0))))


def nearest_boxes(positions: DataFrame, boxes: DataFrame) -> DataFrame:
    """(lat, lon, id_nap, distance_m, free_outlets) for each of ``positions`` (lat, lon), if there is any box.

    ``boxes``: id_nap, lat, lon, free_outlets. At equal distance the smallest id wins.
    """
    places = boxes.groupBy("lat", "lon").agg(F.min(F.struct("id_nap", "free_outlets")).alias("box"))
    places = checkpointed(_in_space(places))
    last = _last_level(places)
    waiting = checkpointed(_in_space(positions.distinct()).withColumn("group", _cell(last)))
    groups = waiting.groupBy("group").agg(*[F.first(F.shiftright("c" + a, MOST_HALVINGS - last)).alias("g" + a) for a in _AXES])
    near = _near_cells(groups, places, last)
    inside = places.select(_cell(last).alias("cell"), F.col("lat").alias("lat2"), F.col("lon").alias("lon2"), "box")
    pairs = waiting.select("lat", "lon", "group").join(near, "group").join(inside, "cell")
    best = pairs.groupBy("lat", "lon").agg(F.min(F.struct(_distance("lat", "lon", "lat2", "lon2").alias("distance_m"), "box")).alias("best"))
    return best.select("lat", "lon", "best.box.id_nap", "best.distance_m", "best.box.free_outlets")


def _free_boxes(inv: Inventory, outlets: DataFrame) -> DataFrame:
    """(id_nap, lat, lon, free_outlets) of the boxes that have some of ``outlets`` and a usable position."""
    counts = outlets.groupBy("id_nap").agg(F.count(F.lit(1)).alias("free_outlets"))
    boxes = _located(inv["nap"].select("id_nap", "latitude", "longitude").join(counts, "id_nap"))
    return boxes.where("usable").select("id_nap", "lat", "lon", "free_outlets")


def _waiting_terminals(inv: Inventory) -> DataFrame:
    """(id_reservation_onu, lat, lon, usable) of the terminals without a patch."""
    waiting = inv["reservation_onu"].where(F.coalesce("id_cross_port", F.lit(0)) <= 0)
    return _located(waiting.select("id_reservation_onu", "latitude", "longitude")).drop("latitude", "longitude")


def boxes_for_waiting_terminals(inv: Inventory) -> DataFrame:
    """Every terminal without a patch, with the nearest box that has a free outlet; NULLs if it has no position."""
    terminals = _waiting_terminals(inv)
    found = nearest_boxes(terminals.where("usable").select("lat", "lon"), _free_boxes(inv, free_outlets(inv)))
    key = [F.when(F.col("usable"), F.col(c)).alias(c) for c in ("lat", "lon")]
    return (terminals.select("id_reservation_onu", *key).join(found, ["lat", "lon"], "left")
            .select("id_reservation_onu", "id_nap", "distance_m", "free_outlets"))


def _next_level(terminals: DataFrame, boxes: DataFrame, before: int) -> int | None:
    """The largest cubes, larger than those after ``before`` halvings, that keep pairs few; None if a side is empty."""
    levels = F.explode(F.array(*[F.struct(F.lit(n).alias("level"), _cell(n).alias("cell")) for n in range(before)])).alias("c")
    sides = terminals.select(levels, F.lit(1).alias("t"), F.lit(0).alias("b")).unionByName(boxes.select(levels, F.lit(0).alias("t"), F.lit(1).alias("b")))
    cells = sides.groupBy("c.level", "c.cell").agg(F.sum("t").cast("double").alias("t"), F.sum("b").cast("double").alias("b"))
    sizes = cells.groupBy("level").agg(F.sum("t").alias("t"), F.sum("b").alias("b"), F.sum(F.col("t") * F.col("b")).alias("pairs")).collect()
    if not sizes or not sizes[0]["t"] or not sizes[0]["b"]:
        return None
    # The surface of a sphere crosses about nine of the cubes around a cube, itself included.
    few = [row["level"] for row in sizes if (9 if row["level"] else 1) * row["pairs"] <= STEP_PAIRS * (row["t"] + row["b"])]
    return min(few, default=before - 1)


def _pairs_within(terminals: DataFrame, boxes: DataFrame, level: int) -> DataFrame:
    """Each terminal with each box at most as far away as a cube after ``level`` halvings is wide; all pairs for 0."""
    around = boxes
    if level:
        for a in _AXES:
            own = F.shiftright("c" + a, MOST_HALVINGS - level)
            near = F.filter(F.sequence(own - 1, own + 1), lambda i: (i >= 0) & (i < 1 << level))
            around = around.withColumn("n" + a, F.explode(near))
        cell = F.shiftleft("nx", 42) + F.shiftleft("ny", 21) + F.col("nz")
    else:
        cell = _cell(0)
    around = around.select(cell.alias("cell"), "id_nap", F.col("lat").alias("lat2"), F.col("lon").alias("lon2"), "free_outlets")
    pairs = terminals.select(_cell(level).alias("cell"), "id_reservation_onu", "lat", "lon").join(around, "cell")
    pairs = pairs.select("id_reservation_onu", "id_nap", _distance("lat", "lon", "lat2", "lon2").alias("distance_m"), "free_outlets")
    # The unit cube is two radii wide. The small margin keeps rounding from cutting a pair off at the edge of a cube.
    return pairs.where(F.col("distance_m") <= 2 * EARTH_RADIUS * 2.0 ** -level * (1 - 1e-9)) if level else pairs


def _settled(pairs: DataFrame) -> DataFrame:
    """The pairs that go together when nearer ones come first on both sides, found in rounds."""
    terminal, box = Window.partitionBy("id_reservation_onu"), Window.partitionBy("id_nap")
    rounds, left = [], pairs
    while not rounds or not left.isEmpty():
        choices = left.select("*", F.row_number().over(terminal.orderBy("distance_m", "id_nap")).alias("choice"))
        places = choices.select("*", F.row_number().over(box.orderBy("distance_m", "id_reservation_onu")).alias("place"))
        places = places.withColumn("settled", (F.col("choice") == 1) & (F.col("place") <= F.col("free_outlets")))
        places = places.withColumn("free_outlets", F.col("free_outlets") - F.count_if("settled").over(box))
        served = places.withColumn("served", F.max("settled").over(terminal))
        after = checkpointed(served.where("settled or (not served and free_outlets > 0)").drop("choice", "place", "served"))
        rounds.append(after.where("settled").select("id_reservation_onu", "id_nap", "distance_m"))
        left = after.where("not settled").drop("settled")
    return reduce(DataFrame.unionByName, rounds)


def share_outlets(terminals: DataFrame, boxes: DataFrame) -> DataFrame:
    """(id_reservation_onu, id_nap, distance_m): at most one box for each terminal, none beyond its free outlets.

    ``terminals``: id_reservation_onu, lat, lon. ``boxes``: id_nap, lat, lon, free_outlets. Both sides prefer what is
    nearer and, at equal distance, the smaller id. No terminal and box would both rather have each other than
    what they got, and one side is used up.
    """
    terminals, boxes = checkpointed(_in_space(terminals)), checkpointed(_in_space(boxes))
    steps, level = [], MOST_HALVINGS + 1
    while level and (level := _next_level(terminals, boxes, level)) is not None:
        found = checkpointed(_settled(_pairs_within(terminals, boxes, level)))
        steps.append(found)
        if level:
            terminals = checkpointed(terminals.join(found, "id_reservation_onu", "left_anti"))
            given = found.groupBy("id_nap").agg(F.count(F.lit(1)).alias("given"))
            rest = F.col("free_outlets") - F.coalesce("given", F.lit(0))
            boxes = checkpointed(boxes.join(given, "id_nap", "left").withColumn("free_outlets", rest).drop("given").where("free_outlets > 0"))
    if not steps:
        return terminals.join(boxes.select("id_nap"), F.lit(False)).select("id_reservation_onu", "id_nap", F.lit(0.0).alias("distance_m"))
    return reduce(DataFrame.unionByName, steps)


def outlets_for_waiting_terminals(inv: Inventory) -> DataFrame:
    """Every terminal without a patch, with the outlet reserved for it; NULLs if it has no position or none is left."""
    outlets, terminals = free_outlets(inv), _waiting_terminals(inv)
    shared = share_outlets(terminals.where("usable").drop("usable"), _free_boxes(inv, outlets))
    numbered = lambda df, *order: df.withColumn("n", F.row_number().over(Window.partitionBy("id_nap").orderBy(*order)))
    reserved = numbered(shared, "distance_m", "id_reservation_onu").join(numbered(outlets, "id_nap_salidas"), ["id_nap", "n"])
    return (terminals.select("id_reservation_onu").join(reserved, "id_reservation_onu", "left")
            .select("id_reservation_onu", "id_nap", "id_nap_salidas", "distance_m"))


def nearest_free_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each terminal still waiting for a patch, the nearest box with a free outlet."""
    return boxes_for_waiting_terminals(Inventory.parquet(spark, data_dir))


def assign_free_outlets(spark: SparkSession, data_dir: str) -> DataFrame:
    """An outlet for each terminal still waiting for a patch, near terminals first and none given twice."""
    return outlets_for_waiting_terminals(Inventory.parquet(spark, data_dir))
