"""Shards of equal row counts that keep linked documents together, by balanced label propagation."""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skewaudit.llm.storage import stored

#: Groups of more than this share of a shard are placed first. There are at most 16 of them for each shard.
LARGE_GROUP = 1 / 16
#: How often documents may move towards the documents that they are linked with.
ROUNDS = 8


def numbered(df: DataFrame, key: str, order: list[str], name: str, n_rows: int, together: str | None = None) -> DataFrame:
    """``df`` with each row's number within its ``key``, from 0 on without gaps.

    Rows are numbered in blocks of about 50,000, so no key is sorted in one task. Rows that are
    equal in ``together``, the first column of ``order``, have successive numbers. ``df`` is
    read more than once and must give the same rows each time.
    """
    blocked = df.withColumn("block", F.pmod(F.xxhash64(*([together] if together else order)), F.lit(n_rows // 50_000 + 1)))
    before = Window.partitionBy(key).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    counts = blocked.groupBy(key, "block").agg(F.count("*").alias("n"))
    first = counts.select(key, "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    own = F.row_number().over(Window.partitionBy(key, "block").orderBy(*order)) - 1
    return blocked.withColumn(name, own).join(first, [key, "block"]).withColumn(name, F.col(name) + F.col("first")).drop("block", "first")


def _chosen(shards: list[int], at: Column) -> Column:
    return F.get(F.array(*map(F.lit, shards)), at)


def place_large(groups: list[tuple[int, int]], quotas: list[int]) -> tuple[list[tuple[int, int, int, int]], list[int]]:
    """Pieces (group, first row, end, shard) of ``groups`` (group, rows), and the room that they leave in each shard.

    The largest goes first, into the fullest shard with room for all of it. One that fits nowhere
    fills the emptiest shard, and what remains of it queues up again.
    """
    room, pieces = list(quotas), []
    queue = [(-rows, group, 0) for group, rows in groups]
    heapq.heapify(queue)
    while queue:
        rows, group, first = heapq.heappop(queue)
        fitting = [k for k, free in enumerate(room) if free >= -rows]
        shard = min(fitting, key=room.__getitem__) if fitting else room.index(max(room))
        size = min(-rows, room[shard])
        pieces.append((group, first, first + size, shard))
        room[shard] -= size
        if size < -rows:
            heapq.heappush(queue, (rows + size, group, first + size))
    return pieces, room


def propagate(nodes: DataFrame, quotas: list[int]) -> DataFrame:
    """Give every node one shard: node and shard, null if no shard has room for it.

    ``nodes`` has node, shard and n: how many linked documents of the node are in the shard now.
    In each round a node asks for the shard that most of its documents are in already, of those
    with room for all of it. As many nodes as the quotas allow move there; the others ask again.
    """
    totals = nodes.groupBy("node").agg(F.sum("n").alias("total"))
    open_ = stored(nodes.join(totals, "node"), "nodes")
    room, blocks, settled = list(quotas), 16, []
    while not open_.isEmpty():
        widest = room.index(max(room))
        fits = _chosen(room, F.col("shard")) >= F.col("total")
        wish = open_.groupBy("node", "total").agg(F.max(F.when(fits, F.struct("n", F.xxhash64("node", "shard"), "shard"))).alias("best"))
        target = F.coalesce("best.shard", F.when(F.col("total") <= room[widest], widest))
        asked = wish.select("node", "total", target.alias("target"), F.pmod(F.xxhash64("node"), F.lit(blocks)).alias("block"))
        loads = asked.where("target is not null").groupBy("target", "block").agg(F.sum("total").alias("load"))
        so_far = Window.partitionBy("target").orderBy("block")
        allowed = loads.withColumn("sum", F.sum("load").over(so_far)).where(F.col("sum") <= _chosen(room, F.col("target")))
        moved = stored(asked.join(allowed.select("target", "block"), ["target", "block"]).select("node", F.col("target").alias("shard"), "total"), "moves")
        taken = {row["shard"]: row["n"] for row in moved.groupBy("shard").agg(F.sum("total").alias("n")).collect()}
        if taken:
            room = [free - taken.get(shard, 0) for shard, free in enumerate(room)]
            settled.append(moved.select("node", "shard"))
            open_ = stored(open_.join(moved.select("node"), "node", "left_anti"), "nodes")
        elif asked.where("target is not null").isEmpty():
            break
        else:
            blocks *= 16  # smaller blocks, until the first one fits
    found = open_.select("node", F.lit(None).cast("int").alias("shard")).distinct()
    for part in settled:
        found = found.unionByName(part)
    return found


def _wishes(places: DataFrame, edges: DataFrame) -> DataFrame:
    """Nodes with more links into another shard than into their own: node, n, shard, target (the shard with the most), loss.

    Of shards with equally many links, a node prefers that of its largest neighbour, so that
    neighbours that lie apart choose the same one.
    """
    there = places.select(F.col("node").alias("b"), F.col("shard").alias("target"))
    pulls = edges.join(there, "b").groupBy(F.col("a").alias("node"), "target").agg(F.sum("links").alias("pull"), F.max("b").alias("largest"))
    home = F.col("target") == F.col("shard")
    choice = F.max(F.when(~home, F.struct("pull", "largest", "target"))).alias("best")
    own = F.coalesce(F.max(F.when(home, F.col("pull"))), F.lit(0))
    chosen = pulls.join(places.where("movable"), "node").groupBy("node", "n", "shard").agg(choice, own.alias("own"))
    return chosen.where("best.pull > own").select("node", "n", "shard", "best.target", (F.col("own") - F.col("best.pull")).alias("loss"))


def follow_links(places: DataFrame, edges: DataFrame, shards: int, rounds: int = ROUNDS) -> DataFrame:
    """Move nodes to the shards of most of their neighbours; no shard's number of rows changes.

    ``places`` has node, n (its rows), shard and movable, ``edges`` has a, b and links, in both
    directions. In each round a random half of the nodes that would gain asks to move, so that
    neighbours don't just change places. As many nodes of a size go from one shard to another
    as come back: first those that want to, then nodes without links, each on offer in one round.
    Returns ``places`` with the new shards.
    """
    lane, back = ["shard", "target", "n"], [F.col("target").alias("shard"), F.col("shard").alias("target"), "n"]
    linked = edges.select(F.col("a").alias("node")).distinct()
    places = stored(places.join(linked.withColumn("linked", F.lit(True)), "node", "left"), "places")
    n_nodes = places.count()
    for round_ in range(rounds):
        wishes = stored(_wishes(places, edges), "wishes")
        if wishes.isEmpty():
            break
        draw = F.xxhash64("node", F.lit(round_))
        asking = wishes.where(F.pmod(draw, F.lit(2)) == 0).withColumn("asks", F.lit(True))
        elsewhere = F.pmod(F.col("shard") + 1 + F.pmod(draw, F.lit(max(shards - 1, 1))), F.lit(shards)).cast("int")
        on_offer = places.where("movable and linked is null").where(F.pmod(F.xxhash64("node"), F.lit(rounds)) == round_)
        offers = on_offer.select("node", "n", "shard", elsewhere.alias("target"), F.lit(0).cast("long").alias("loss"), F.lit(False).alias("asks"))
        ready = stored(asking.unionByName(offers), "ready")
        counts = ready.groupBy(lane).agg(F.count_if("asks").alias("asked"), F.count("*").alias("all"))
        returning = counts.select(*back, F.col("asked").alias("asked_back"), F.col("all").alias("all_back"))
        going = F.least(F.greatest("asked", "asked_back"), "all", "all_back")
        exchanged = counts.join(returning, lane).select(*lane, "asked", going.alias("going")).where("going > 0")
        queue = ready.join(exchanged, lane).withColumn("lane", F.struct(*lane, "asks"))
        place = F.col("number") + F.when(F.col("asks"), 0).otherwise(F.col("asked"))
        moved = numbered(queue, "lane", ["loss", "node"], "number", n_nodes).where(place < F.col("going")).select("node", "target")
        places = stored(places.join(moved, "node", "left").withColumn("shard", F.coalesce("target", "shard")).drop("target"), "places")
    return places.drop("linked")


def _regrouped(dealt: DataFrame, links: DataFrame, shards: int) -> DataFrame:
    """``dealt`` (with group and large) after its groups of equal texts have followed ``links`` between documents."""
    named = dealt.where("doc_id is not null").groupBy("doc_id").agg(F.min("group").alias("group"))
    ends = links.join(named.select(F.col("doc_id").alias("a"), F.col("group").alias("from")), "a").join(
        named.select(F.col("doc_id").alias("b"), F.col("group").alias("to")), "b"
    )
    pairs = stored(ends.where("from != to").groupBy("from", "to").agg(F.count("*").alias("links")), "pairs")
    both = pairs.select(F.col("from").alias("a"), F.col("to").alias("b"), "links").union(pairs.select("to", "from", "links"))
    edges = stored(both.groupBy("a", "b").agg(F.sum("links").alias("links")), "edges")
    movable = ~F.max("large") & (F.min("shard") == F.max("shard"))
    places = dealt.groupBy(F.col("group").alias("node")).agg(F.count("*").alias("n"), F.min("shard").alias("shard"), movable.alias("movable"))
    placed = follow_links(places, edges, shards).where("movable").select(F.col("node").alias("group"), F.col("shard").alias("new"))
    # Large groups and those in several shards stay, so no join gathers their rows.
    moved = dealt.where("not large").join(placed, "group", "left").withColumn("shard", F.coalesce("new", "shard")).drop("new")
    return stored(moved.unionByName(dealt.where("large")), "regrouped")


def shard(docs: DataFrame, shards: int = 16, links: DataFrame | None = None) -> DataFrame:
    """Deal ``docs`` (doc_id, text) into shards whose row counts differ by one at most.

    Documents with equal texts are linked and share a shard. Only a group that no shard has room
    for is split, into as few pieces as possible. ``links`` (a, b: doc_ids) names further documents
    that belong together; each group of equal texts moves towards most of those that it is linked
    with, as long as the shards stay even. Links of null or unknown doc_ids count for nothing. Returns doc_id, size (bytes of the text and 1 more), text_crc32,
    shard and slot (from 0 on within the shard). A null text counts as empty. Repeated rows and
    rows without a doc_id are dealt out like others; an empty table gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    facts = docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("group")
    )
    facts = stored(facts.withColumn("home", F.pmod(F.xxhash64("doc_id", "group"), F.lit(shards)).cast("int")), "facts")
    n_rows = facts.count()
    quotas = [n_rows // shards + (k < n_rows % shards) for k in range(shards)]

    columns = ["doc_id", "size", "text_crc32", "group", "shard", "large"]
    groups = stored(facts.groupBy("group").agg(F.count("*").alias("members")).where("members > 1"), "groups")
    is_large = F.col("members") > n_rows / shards * LARGE_GROUP
    pieces, room = place_large([tuple(row) for row in groups.where(is_large).collect()], quotas)
    split = {group for group, first, _, _ in pieces if first > 0}
    places = docs.sparkSession.createDataFrame([(*piece, piece[0] in split) for piece in pieces], "group long, first long, end long, shard int, split boolean")
    whole = facts.join(F.broadcast(places.where("not split")), "group").withColumn("large", F.lit(True)).select(*columns)
    parted = facts.join(F.broadcast(places.where("split").select("group").distinct()), "group", "left_semi")
    parted = numbered(parted, "group", ["doc_id", "text_crc32"], "number", n_rows).join(F.broadcast(places.where("split")), "group")
    parted = parted.where("number >= first and number < end").withColumn("large", F.lit(True)).select(*columns)

    linked = facts.join(groups.where(~is_large), "group").withColumnRenamed("group", "node")
    placed = propagate(linked.groupBy("node", F.col("home").alias("shard")).agg(F.count("*").alias("n")), room)
    settled = linked.join(placed, "node").withColumnRenamed("node", "group").withColumn("large", F.lit(False)).select(*columns).union(whole).union(parted)
    alone = facts.join(groups, "group", "left_anti").withColumn("shard", F.lit(None).cast("int")).withColumn("large", F.lit(False)).select(*columns)
    known = stored(settled.union(alone), "placed")

    # Documents without links fill each shard to its quota, and so do groups that found no room; their copies stay side by side.
    filled = {row["shard"]: row["n"] for row in known.where("shard is not null").groupBy("shard").agg(F.count("*").alias("n")).collect()}
    ends = [sum(quotas[: k + 1]) - sum(filled.get(j, 0) for j in range(k + 1)) for k in range(shards)]
    rest = numbered(known.where("shard is null").drop("shard").withColumn("all", F.lit(0)), "all", ["text_crc32", "doc_id"], "number", n_rows, together="text_crc32")
    # The number of shards that are full before this row is the shard that it falls into.
    full = sum((F.col("number") >= end).cast("int") for end in ends)
    dealt = stored(known.where("shard is not null").unionByName(rest.withColumn("shard", full).drop("all", "number")), "dealt")
    if links is not None:
        dealt = _regrouped(dealt, links, shards)
    return numbered(dealt.drop("group", "large"), "shard", ["doc_id", "text_crc32"], "slot", n_rows)
