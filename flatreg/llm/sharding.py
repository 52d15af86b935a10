"""Sharding on a consistent-hash ring with virtual nodes and bounded loads.

The ring has a fixed number of cells. Each shard owns the cells before its
virtual nodes, and a document goes to the cell its hash names. A shard holds
no more than its equal share of rows: what overflows continues clockwise to the
next cell of a shard that has room. So sizes differ by one row at most, and
only the overflow leaves its home shard.

Only counts per cell are used to plan the moves, so the plan is as small as
the ring, whatever the size of the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flatreg.session import checkpoint_root

CELLS = 8192
VIRTUAL_NODES = 128
#: Identical rows that share one place on the ring; more of them get further places.
COPIES_TOGETHER = 10_000


def share(part: Column, whole: Column, total: Column) -> Column:
    """floor(part * total / whole) without overflow; 0 for an empty whole."""
    product = part.cast("decimal(19,0)") * total.cast("decimal(19,0)")
    return F.coalesce(F.floor(F.try_divide(product, whole.cast("decimal(19,0)"))).cast("long"), F.lit(0))


def ring_cells(spark, shards: int, cells: int, virtual_nodes: int) -> DataFrame:
    """The shard that owns each cell: that of the first virtual node at or after it, clockwise."""
    nodes = (
        spark.range(shards * virtual_nodes)
        .select((F.col("id") / virtual_nodes).cast("int").alias("node"), (F.col("id") % virtual_nodes).alias("nth"))
        .select(F.pmod(F.xxhash64("node", "nth"), F.lit(cells)).alias("cell"), "node")
        .groupBy("cell")
        .agg(F.min("node").alias("node"))
    )
    onward = Window.orderBy("cell").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    whole = Window.orderBy("cell").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (
        spark.range(cells)
        .select(F.col("id").alias("cell"))
        .join(nodes, "cell", "left")
        .select("cell", F.coalesce(F.first("node", ignorenulls=True).over(onward), F.first("node", ignorenulls=True).over(whole)).alias("shard"))
    )


def plan_moves(counts: DataFrame, owners: DataFrame, shards: int, cells: int) -> DataFrame:
    """For each cell, which of its rows go where: an array of (first_rank, shard, first_slot)."""
    of_shard, along = Window.partitionBy("shard"), Window.partitionBy("shard").orderBy("cell")
    loads = owners.join(counts, "cell", "left").fillna(0, ["n"]).withColumns({"load": F.sum("n").over(of_shard), "owned": F.count("*").over(of_shard), "nth": F.row_number().over(along) - 1, "before": F.sum("n").over(along) - F.col("n")})
    every = Window.partitionBy()
    # the fullest shards take the rows that are left over from equal shares
    loads = loads.withColumns({"total": F.sum("n").over(every), "place": F.dense_rank().over(Window.orderBy(F.desc("load"), "shard"))})
    capacity = F.floor(F.col("total") / shards) + (F.col("place") <= F.col("total") % shards).cast("long")
    flow = loads.withColumns({"surplus": F.greatest(F.col("load") - capacity, F.lit(0)), "room": F.greatest(capacity - F.col("load"), F.lit(0))})
    flow = flow.select(
        "cell",
        "shard",
        "n",
        (share(F.col("before") + F.col("n"), F.col("load"), F.col("surplus")) - share(F.col("before"), F.col("load"), F.col("surplus"))).alias("out"),
        (share(F.col("nth") + 1, F.col("owned"), F.col("room")) - share(F.col("nth"), F.col("owned"), F.col("room"))).alias("into"),
    )
    # begin where no overflow arrives from behind: from there on, room always comes after the rows that need it
    flow = flow.withColumn("carried", F.sum(F.col("out") - F.col("into")).over(Window.orderBy("cell")))
    flow = flow.withColumn("start", F.min(F.struct("carried", "cell")).over(every)["cell"])
    clockwise = Window.orderBy(F.pmod(F.col("cell") - F.col("start") - 1, F.lit(cells)))
    flow = flow.withColumns({"out_from": F.sum("out").over(clockwise) - F.col("out"), "into_from": F.sum("into").over(clockwise) - F.col("into"), "moved": F.sum("out").over(every)}).checkpoint()

    # overflow i takes free place i: cut both sequences wherever either begins a new cell
    leaving = flow.where("out > 0").select(F.col("out_from").alias("at"), F.struct("cell", "n", "out", "out_from").alias("source"), F.lit(None).cast("int").alias("target"), "moved")
    free = flow.where("into > 0").select(F.col("into_from").alias("at"), F.lit(None).cast(leaving.schema["source"].dataType).alias("source"), F.col("shard").alias("target"), "moved")
    order = Window.orderBy("at")
    cuts = leaving.unionByName(free).groupBy("at").agg(F.max("source").alias("source"), F.max("target").alias("target"), F.max("moved").alias("moved"))
    cuts = cuts.select("at", (F.lead("at").over(order)).alias("next"), "moved", F.last("source", ignorenulls=True).over(order).alias("s"), F.last("target", ignorenulls=True).over(order).alias("shard"))
    overflow = cuts.select(F.col("s.cell").alias("cell"), (F.col("s.n") - F.col("s.out") + F.col("at") - F.col("s.out_from")).alias("first_rank"), (F.coalesce("next", "moved") - F.col("at")).alias("length"), "shard")
    home = flow.select("cell", F.lit(0).cast("long").alias("first_rank"), (F.col("n") - F.col("out")).alias("length"), "shard")
    pieces = home.unionByName(overflow).where("length > 0")
    pieces = pieces.withColumn("first_slot", F.sum("length").over(Window.partitionBy("shard").orderBy("cell", "first_rank")) - F.col("length"))
    return pieces.groupBy("cell").agg(F.array_sort(F.collect_list(F.struct("first_rank", "shard", "first_slot"))).alias("pieces"))


def ring_shards(docs: DataFrame, shards: int = 24, cells: int = CELLS, virtual_nodes: int = VIRTUAL_NODES, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each document: doc_id, size, text_crc32, its shard and its slot there, counted from 0.

    The size is the text's UTF-8 bytes plus 8; a null text has no bytes and the
    checksum 0. Shards differ by one row at most. Identical rows are counted
    first and then dealt like any others, so no task gathers them. Other columns
    are not read.
    """
    checkpoint_root(docs.sparkSession)
    body = F.coalesce(F.col(text), F.lit(""))
    keys = docs.select(F.col(doc_id).alias("doc_id"), (F.octet_length(body) + 8).cast("long").alias("size"), F.crc32(body).alias("text_crc32"))
    copies = keys.groupBy("doc_id", "size", "text_crc32").agg(F.count("*").alias("copies"))
    heaps = copies.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("copies") - 1, F.lit(COPIES_TOGETHER).cast("long"))).alias("from"))
    placed = heaps.select(
        "doc_id",
        "size",
        "text_crc32",
        F.least(F.lit(COPIES_TOGETHER), F.col("copies") - F.col("from")).alias("copies"),
        F.xxhash64("doc_id", "size", "text_crc32", "from").alias("position"),
    )
    placed = placed.withColumn("cell", F.pmod("position", F.lit(cells))).checkpoint()
    counts = placed.groupBy("cell").agg(F.sum("copies").alias("n"))
    moves = plan_moves(counts, ring_cells(docs.sparkSession, shards, cells, virtual_nodes), shards, cells)
    order = Window.partitionBy("cell").orderBy("position", "doc_id", "size", "text_crc32", "copies")
    ranked = placed.withColumn("rank", F.sum("copies").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("copies"))
    rows = ranked.select("cell", "doc_id", "size", "text_crc32", F.explode(F.sequence("rank", F.col("rank") + F.col("copies") - 1)).alias("rank"))
    piece = F.element_at(F.filter("pieces", lambda p: p["first_rank"] <= F.col("rank")), -1)
    # the plan has a row for each cell of the ring at most
    dealt = rows.join(F.broadcast(moves), "cell").withColumn("piece", piece)
    return dealt.select("doc_id", "size", "text_crc32", F.col("piece.shard").alias("shard"), (F.col("piece.first_slot") + F.col("rank") - F.col("piece.first_rank")).alias("slot"))
