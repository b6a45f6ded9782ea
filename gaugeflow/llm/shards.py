"""Shards of equal row counts that keep linked rows together.

Groups that need a good part of a shard are placed first, largest first, where
they fit whole; only what no shard can hold is cut, and fills a shard at a time.
The others follow by balanced label propagation: rows start in shards by hash,
as many as there is room. In each round every group of linked rows looks where
most of its members are and moves the others there, as far as that shard has
room. Rows without links then fill the shards to sizes that differ by one at
most. Only counts travel between rounds.
"""

from __future__ import annotations

from heapq import heapify, heappop, heappush

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow.llm.scratch import stored

SHARDS = 40
ROUNDS = 6
#: Parts of a shard; groups that fill more than one are placed first.
_PART = 8
#: Steps in which a shard accepts groups until it is full.
_STEPS = 256
#: Starting places that the room of all shards is dealt to.
_PLACES = 4096
#: Rows that one task numbers.
_NUMBERED_ROWS = 200_000


def _place_whole(sizes: dict[int, int], room: list[int]) -> list[tuple[int, int, int, int]]:
    """``(group, first, end, shard)``: which rows of each group go where; takes them from ``room``.

    The largest group comes first and takes the tightest shard that holds it.
    If none does, it fills the one with most room, and its rest waits its turn.
    """
    waiting, placed = [(-n, group, 0) for group, n in sizes.items()], []
    heapify(waiting)
    while waiting:
        n, group, first = heappop(waiting)
        fits = [s for s, free in enumerate(room) if free >= -n]
        shard = min(fits, key=room.__getitem__) if fits else max(range(len(room)), key=room.__getitem__)
        taken = min(-n, room[shard])
        room[shard] -= taken
        placed.append((group, first, first + taken, shard))
        if taken < -n:
            heappush(waiting, (n + taken, group, first + taken))
    return placed


def _large_groups(large: DataFrame, part_rows: int, room: list[int]) -> DataFrame:
    """``(row, unit, start)`` of the rows of large groups, with the shard that ``_place_whole`` gives them."""
    part = F.pmod(F.xxhash64("row", F.lit(1)), F.ceil(F.col("size") / part_rows))
    large = large.select("row", "unit", part.alias("part"))
    # Bounded by the number of shards, as each group fills a part of one.
    counts = large.groupBy("unit", "part").agg(F.count("*").alias("n")).orderBy("unit", "part").collect()
    sizes, parts = {}, []
    for r in counts:
        parts.append((r.unit, r.part, sizes.get(r.unit, 0), r.n))
        sizes[r.unit] = sizes.get(r.unit, 0) + r.n
    shares = {}
    for unit, first, end, shard in _place_whole(sizes, room):
        shares.setdefault(unit, []).append((first, end, shard))
    plan = [
        (unit, part, max(first, before) - before, min(end, before + n) - before, shard)
        for unit, part, before, n in parts
        for first, end, shard in shares[unit]
        if first < before + n and before < end
    ]
    plan = large.sparkSession.createDataFrame(plan, "unit long, part long, first long, end long, start int")
    number = F.row_number().over(Window.partitionBy("unit", "part").orderBy("row")) - 1
    return (
        large.withColumn("number", number).join(F.broadcast(plan), ["unit", "part"])
        .where("number >= first and number < end")
        .select("row", F.xxhash64("unit", "start").alias("unit"), "start")
    )


def _propagate(cells: DataFrame, quota: int, shards: int, rounds: int) -> DataFrame:
    """Move cells, rows of one unit that share a shard, to the shard where most of their unit is."""
    cells = stored(cells, "shard-cells")
    all_shards = cells.sparkSession.range(shards).select(F.col("id").cast("int").alias("shard"))
    for _ in range(rounds):
        load = cells.groupBy("shard").agg(F.sum("n").alias("load"))
        room = all_shards.join(load, "shard", "left").select(
            "shard", (F.lit(quota) - F.coalesce("load", F.lit(0))).alias("room")
        )
        by_shard = cells.groupBy("unit", "shard").agg(F.sum("n").alias("here"))
        total = by_shard.groupBy("unit").agg(F.sum("here").alias("all"))
        # One row for each shard: its size is bounded by the number of shards.
        choice = by_shard.join(total, "unit").join(F.broadcast(room), "shard").where("all - here <= room")
        goal = choice.groupBy("unit").agg(
            F.max(F.struct("here", F.xxhash64("unit", "shard").alias("tie"), "shard", "room", "all")).alias("goal")
        ).select("unit", "goal.*").where("here < all").withColumnRenamed("shard", "goal")
        step = F.pmod(F.xxhash64("unit"), F.lit(_STEPS)).alias("step")
        asked = goal.groupBy("goal", "room", step).agg(F.sum(F.col("all") - F.col("here")).alias("asked"))
        so_far = F.sum("asked").over(Window.partitionBy("goal").orderBy("step"))
        # At most one row for each shard and step.
        granted = F.broadcast(asked.withColumn("so_far", so_far).where("so_far <= room").select("goal", "step"))
        moves = goal.select("unit", "goal", step).join(granted, ["goal", "step"]).select("unit", "goal")
        moved = cells.join(moves, "unit", "left").select(
            "unit", "start", F.coalesce("goal", "shard").alias("shard"), "n", (F.col("goal") != F.col("shard")).alias("new")
        )
        cells = stored(moved, "shard-cells")
        if not cells.where("new").limit(1).count():
            break
        cells = cells.drop("new")
    return cells.select("unit", "start", "shard")


def assign_shards(rows: DataFrame, link: str, shards: int = SHARDS, rounds: int = ROUNDS) -> DataFrame:
    """``rows`` with ``shard`` (from 0) and ``slot`` (from 0, without gaps in each shard).

    Rows with the same value of ``link`` are linked; NULL links with nothing.
    Pass slim rows: they are stored and shuffled. An empty table stays empty.
    """
    columns = [F.col(c).alias(f"c{i}") for i, c in enumerate(rows.columns)]
    rows_in = rows.select(*columns, F.col(link).alias("link"), F.monotonically_increasing_id().alias("row"))
    data = stored(rows_in, "shard-rows")
    count = data.count()
    quota = count // shards
    largest = max(1, quota // _PART)
    room = [quota + (s < count % shards) for s in range(shards)]

    groups = data.where("link is not null").groupBy("link").agg(F.count("*").alias("size")).where("size > 1")
    members = data.select("row", "link").join(groups, "link").select("row", F.xxhash64("link").alias("unit"), "size")
    large = _large_groups(members.where(F.col("size") > largest), largest, room)
    places = [s for s, free in enumerate(room) for _ in range(free * _PLACES // max(1, sum(room)))] or range(shards)
    place = F.pmod(F.xxhash64("row"), F.lit(len(places))).cast("int")
    start = F.get(F.expr(f"array({', '.join(map(str, places))})"), place)
    linked = large.union(members.where(F.col("size") <= largest).select("row", "unit", start.alias("start")))
    cells = linked.groupBy("unit", "start").agg(F.count("*").alias("n")).withColumn("shard", F.col("start"))
    placed = linked.join(_propagate(cells, quota, shards, rounds), ["unit", "start"]).select("row", "shard")

    buckets = max(1, count // (shards * _NUMBERED_ROWS))
    homes = data.join(placed, "row", "left").select(
        *data.columns,
        F.coalesce("shard", start).alias("home"),
        F.isnull("shard").alias("free"),
        F.pmod(F.xxhash64("row", F.lit(2)), F.lit(buckets)).alias("bucket"),
    )
    homes = stored(homes, "shard-homes")
    # One row for each shard and bucket; a bucket stands for many thousand rows.
    order = Window.partitionBy("home").orderBy("free", "bucket")
    before = (
        homes.groupBy("home", "free", "bucket").agg(F.count("*").alias("n"))
        .withColumn("before", F.sum("n").over(order) - F.col("n")).drop("n")
    )
    number = F.row_number().over(Window.partitionBy("home", "free", "bucket").orderBy("row"))
    ranked = homes.withColumn("number", number).join(before, ["home", "free", "bucket"]).withColumn(
        "rank", F.col("before") + F.col("number") - 1
    )

    have = {r.home: r.n for r in homes.groupBy("home").agg(F.count("*").alias("n")).collect()}
    sizes = [(s, have.get(s, 0), quota + (s < count % shards)) for s in range(shards)]
    over = gap = 0
    plan = []
    for shard, n, limit in sizes:
        plan.append((shard, n, limit, over, gap, gap + max(0, limit - n)))
        over, gap = over + max(0, n - limit), plan[-1][-1]
    plan = F.broadcast(rows.sparkSession.createDataFrame(
        plan, "home int, held long, quota long, spilled long, gap_start long, gap_end long"
    ))
    settled = ranked.join(plan.select("home", "quota", "spilled"), "home").withColumn(
        "extra", F.when(F.col("rank") >= F.col("quota"), F.col("spilled") + F.col("rank") - F.col("quota"))
    )
    gaps = plan.where("gap_start < gap_end").select(F.col("home").alias("other"), "held", "gap_start", "gap_end")
    fits = (F.col("extra") >= F.col("gap_start")) & (F.col("extra") < F.col("gap_end"))
    return settled.join(gaps, fits, "left").select(
        *(F.col(f"c{i}").alias(c) for i, c in enumerate(rows.columns)),
        F.coalesce("other", "home").alias("shard"),
        F.coalesce(F.col("held") + F.col("extra") - F.col("gap_start"), "rank").alias("slot"),
    )
