"""Balanced label propagation: linked documents share a shard, shards stay even."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cairn.llm.positions import with_positions
from cairn.llm.staging import join_counted, staged

ROUNDS = 10


def balanced_shards(rows: DataFrame, links: DataFrame, shards: int, rounds: int = ROUNDS) -> DataFrame:
    """Deal ``rows`` to ``shards`` of equal row counts, keeping linked rows together.

    ``rows`` has a unique, non-null integer column ``row``; ``links`` has
    ``row`` and ``link``, and rows with an equal, non-null ``link`` are
    neighbours.  A row may have several links or none.  Returns ``row``,
    ``shard`` (from 0) and ``slot``, gapless from 0 within each shard.  Counts
    of any two shards differ by at most one.

    Linked rows start spread evenly.  In each round a link's members vote with
    their shards; the shards holding most of them (as many as the group needs
    to fit) attract the others.  Between two shards as many rows move one way
    as the other, and beyond that only into room held for unlinked rows, so no
    quota is ever exceeded.  Rounds end when nothing moves.  Unlinked rows then
    fill every shard up to its quota.
    """
    total = rows.count()
    quota = [total // shards + (shard < total % shards) for shard in range(shards)]
    shared = links.filter("link is not null").groupBy("link").agg(F.count("*").alias("members")).filter("members > 1")
    linked = join_counted(links.select("row", "link"), shared.withColumn("carriers", F.col("members")), "link", "carriers", total)
    members = staged(linked.distinct(), "members")
    # A group too large for one shard settles on several, chosen by row.
    homes = F.ceil(F.col("members") / max(1, quota[-1])).cast("int")
    first = with_positions(members.select("row").distinct().select(F.lit(0).alias("all"), "row", F.xxhash64("row").alias("mix")), "all", ["mix", "row"])
    state = staged(members.join(first.select("row", (F.col("position") % shards).cast("int").alias("shard")), "row"), "shards")
    for _ in range(rounds):
        held = {r["shard"]: r["n"] for r in state.groupBy("shard").agg(F.count_distinct("row").alias("n")).collect()}
        tally = state.groupBy("link", "members", "shard").agg(F.count("*").alias("votes"))
        by_votes = Window.partitionBy("link").orderBy(F.desc("votes"), F.xxhash64("link", "shard"))
        ranked = tally.withColumn("rank", F.row_number().over(by_votes))
        homes_of = ranked.filter(F.col("rank") <= homes).groupBy("link").agg(F.sort_array(F.collect_list("shard")).alias("homes"), F.max("votes").alias("pull"))
        leaving = ranked.filter(F.col("rank") > homes).join(homes_of, "link").select("link", "shard", "votes", "homes", (F.col("pull") - F.col("votes")).alias("gain"))
        target = F.element_at("homes", (F.pmod(F.xxhash64("row"), F.size("homes")) + 1).cast("int"))
        wishes = (
            join_counted(state, leaving, ["link", "shard"], "votes", total)
            .select("row", "shard", target.alias("to"), "gain")
            .groupBy("row", "shard")
            .agg(F.max_by("to", F.struct("gain", "to")).alias("to"), F.max("gain").alias("gain"))
            .select("row", "to", (F.col("shard") * shards + F.col("to")).alias("way"), (-F.col("gain")).alias("loss"))
        )
        queue = with_positions(wishes, "way", ["loss", "row"])
        wanted = {r["way"]: r["n"] for r in queue.groupBy("way").agg(F.count("*").alias("n")).collect()}
        moves = allowed_moves(wanted, [q - held.get(shard, 0) for shard, q in enumerate(quota)])
        if not sum(moves.values()):
            break
        limits = F.create_map(*[F.lit(x) for way in moves.items() for x in way])
        moved = queue.filter(F.col("position") < limits[F.col("way")]).select("row", "to")
        state = staged(state.join(moved, "row", "left").select("link", "row", "members", F.coalesce("to", "shard").alias("shard")), "shards")
    held = {r["shard"]: r["n"] for r in state.groupBy("shard").agg(F.count_distinct("row").alias("n")).collect()}
    placed = rows.select("row").join(state.select("row", "shard").distinct(), "row", "left")
    numbered = with_positions(placed.select("row", F.coalesce("shard", F.lit(-1)).alias("shard")), "shard", ["row"])
    return fill(numbered, quota, held)


def allowed_moves(wanted: dict[int, int], room: list[int]) -> dict[int, int]:
    """How many of the ``wanted`` moves (key: from * shards + to) keep every quota.

    Opposite moves are matched one for one; what is left enters free ``room``.
    """
    shards, moves = len(room), {}
    for way, count in sorted(wanted.items()):
        back = way % shards * shards + way // shards
        swapped = min(count, wanted.get(back, 0))
        extra = min(count - swapped, room[way % shards])
        room[way % shards] -= extra
        moves[way] = swapped + extra
    return moves


def fill(numbered: DataFrame, quota: list[int], held: dict[int, int]) -> DataFrame:
    """Give the unlinked rows (shard -1, numbered) the places left in each shard."""
    starts, at = [], 0
    for shard, size in enumerate(quota):
        starts.append((at, held.get(shard, 0), shard))
        at += size - held.get(shard, 0)
    place = F.lit(None).cast("struct<start:bigint,taken:bigint,shard:int>")
    for start, taken, shard in starts:
        here = F.struct(F.lit(start).cast("long").alias("start"), F.lit(taken).cast("long").alias("taken"), F.lit(shard).alias("shard"))
        place = F.when(F.col("position") >= start, here).otherwise(place)
    free = F.col("shard") < 0
    return numbered.withColumn("place", place).select(
        "row",
        F.when(free, F.col("place.shard")).otherwise(F.col("shard")).alias("shard"),
        F.when(free, F.col("position") - F.col("place.start") + F.col("place.taken")).otherwise(F.col("position")).alias("slot"),
    )
